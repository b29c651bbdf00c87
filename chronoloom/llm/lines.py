"""Removing runs of lines that occurred earlier in the corpus, found by winnowing. Only built-in functions are used.

A window is a shortest run of lines that is worth removing. The least line hash of each window is a fingerprint
(Schleimer et al., "Winnowing", 2003), so two equal runs always share one, and most lines are never shuffled.
Positions with a shared fingerprint are extended backwards and forwards over the lines around them. The extensions are
matched by their hash with the earliest one, not pair by pair, so a footer on a third of all pages costs one row per
page. Overlapping matches join up into the whole repeated run.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoloom.llm.expressions import WHITESPACE, indices, let, text_or_empty, total
from chronoloom.llm.rows import join_results, row_key
from chronoloom.operators.joins import lookup_join
from chronoloom.scratch import materialize


def remove_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    min_lines: int = 3,
    min_chars: int = 200
) -> DataFrame:
    """Delete every run of at least `min_lines` lines, or of at least `min_chars` characters, that started earlier too.

    Earlier means in a document with a lower id, or higher up in the same one. Lines are compared without the white
    space around them. Blank lines are passed over, and go only from between two deleted lines.

    Replaces the text, and adds `n_lines` (before), `n_removed_lines` and `removed_runs`, the `first` and `last` line
    of each deleted stretch, counted from 0. The first occurrence of a line always stays.

    Null and empty texts stay as they are; a text that loses every line becomes empty. Null ids come last, and texts
    that share an id are ordered by their hash. Rows equal in id and text are one document and get equal results.
    Texts of any length are read whole, and an empty table gives an empty result.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("a run has at least one line and one character")
    windows = _LineWindows(min_lines, min_chars)
    key = row_key(id_col, text_col)
    text = text_or_empty(text_col)
    lines = F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(text, "\n")
    )

    fingerprints = materialize(
        docs.select(
            key.alias("key"),
            F.col(id_col).alias("id"),
            F.inline(let(_hash_lines(lines), windows.fingerprints)),
        )
    )
    shared = (
        fingerprints.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    extensions = materialize(
        lookup_join(fingerprints, shared, ["fingerprint"], "left_semi").select(
            "key", "id", F.inline(windows.through(F.col("around"), F.col("centre")))
        )
    )
    position = F.struct(F.isnull("id").alias("lacks_id"), "id", "key", "first")
    earliest = extensions.groupBy("least", "content").agg(
        F.min(position).alias("earliest")
    )
    removed = (
        lookup_join(extensions, earliest, ["least", "content"], "inner")
        .where(position > F.col("earliest"))
        .select("key", F.explode(F.sequence("first", "last")).alias("line"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("line")).alias("lines"))
    )

    def delete(found: Column) -> dict[str, Column]:
        runs = F.when(found.isNull(), F.array()).otherwise(
            _to_line_ranges(found.lines, lines)
        )

        def remaining(bound: Column) -> Column:
            gone = F.flatten(
                F.transform(runs, lambda run: F.sequence(run.first, run.last))
            )
            return F.transform(
                F.array_except(indices(F.size(bound)), gone),
                lambda line: F.get(bound, line),
            )

        return {
            text_col: F.when(found.isNull(), F.col(text_col)).otherwise(
                F.array_join(let(lines, remaining), "\n")
            ),
            "n_lines": F.size(lines).cast("long"),
            "n_removed_lines": total(
                F.transform(runs, lambda run: run.last - run.first + 1)
            ),
            "removed_runs": runs,
        }

    return join_results(docs, key, removed, delete)


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITESPACE))


def _hash_lines(lines: Column) -> Column:
    """The `hash` and the `chars` of each line that is not blank, and its `number` among those."""

    def describe(line: Column, number: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
            number.alias("number"),
        )

    return F.transform(F.array_remove(F.transform(lines, _trim_line), ""), describe)


def _to_line_ranges(numbers: Column, lines: Column) -> Column:
    """Sorted `numbers` of lines that are not blank, as stretches from a `first` to a `last` place among all `lines`."""
    firsts = F.array_except(numbers, F.transform(numbers, lambda number: number + 1))
    lasts = F.array_except(numbers, F.transform(numbers, lambda number: number - 1))

    def stretches(places: Column) -> Column:
        return F.zip_with(
            firsts,
            lasts,
            lambda a, b: F.struct(places[a].alias("first"), places[b].alias("last")),
        )

    return let(
        F.array_compact(
            F.transform(
                lines, lambda line, place: F.when(_trim_line(line) != "", place)
            )
        ),
        stretches,
    )


@dataclass(frozen=True)
class _LineWindows:
    min_lines: int
    min_chars: int

    def runs_from(self, lines: Column, start: Column) -> Column:
        """The runs of up to `min_lines` that start at a line and are worth removing. The first is its window."""
        ahead = F.slice(lines, start + 1, self.min_lines)
        runs = F.transform(ahead, lambda _, more: F.slice(lines, start + 1, more + 1))
        return F.filter(
            runs,
            lambda run: (F.size(run) == self.min_lines)
            | (total(run.chars) >= self.min_chars),
        )

    def fingerprints(self, lines: Column) -> Column:
        """Each line that is the least of some window, with the lines `around` it and its place among those."""

        def least_place(_: Column, start: Column) -> Column:
            hashes = F.get(self.runs_from(lines, start), 0).hash
            return (
                start
                + let(
                    hashes, lambda bound: F.array_position(bound, F.array_min(bound))
                ).cast("int")
                - 1
            )

        def describe(place: Column) -> Column:
            centre = F.least(place, F.lit(self.min_lines - 1))
            around = F.slice(lines, place - centre + 1, centre + self.min_lines)
            return F.struct(
                lines[place].hash.alias("fingerprint"),
                around.alias("around"),
                centre.alias("centre"),
            )

        return F.transform(
            F.array_distinct(F.array_compact(F.transform(lines, least_place))), describe
        )

    def through(self, around: Column, centre: Column) -> Column:
        """The line at `centre` extended both ways: each run as two hashes and its `first` and `last` line."""

        def reaching_centre(start: Column) -> Column:
            return F.filter(
                self.runs_from(around, start), lambda run: start + F.size(run) > centre
            )

        return F.transform(
            F.flatten(F.transform(indices(centre + 1), reaching_centre)),
            lambda run: F.struct(
                F.array_min(run.hash).alias("least"),
                F.xxhash64(run.hash, run.chars).alias("content"),
                F.array_min(run.number).alias("first"),
                F.array_max(run.number).alias("last"),
            ),
        )
