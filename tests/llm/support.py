"""Small synthetic corpora and the edge-case rows that every operator must handle."""

from collections.abc import Callable, Iterable
from random import Random

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tests.support import bag, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names the operators use for their temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *(
        "key",
        "_key",
        "_KEY_",
        "_their__key",
        "_result",
        "_value",
        "_place",
        "_ids",
        "_copy",
        "_slice",
        "a.b",
    ),
    *(
        "id",
        "node",
        "first",
        "row",
        "rank",
        "draw",
        "serial",
        "document",
        "group",
        "place",
        "term",
        "words",
        "lines",
    ),
]


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate synthetic text with one sentence per line. Different seeds share words but no lines."""
    rng = Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "sté",
        "tu",
        "vo",
        "zan",
        "el",
        "ür",
        "pa",
        "dor",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    lines = (
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


EDGE_CASE_DOCS = [
    (901, None, "en", "web"),
    (902, "", None, "web"),
    (903, " \t\n\r\n", "en", None),
    (904, "One", "en", "web"),
    (905, "İKİ Kelvin ΟΔΟΣ 😀\x00\x1f é 漢字", "tr", "books"),
    (906, generate_text(906, 30_000), "en", "books"),
    *3 * [(907, generate_text(907, 60), "en", "web")],
    (907, generate_text(907, 60), "de", "books"),
    (908, generate_text(908, 40), "en", "web"),
    (908, generate_text(909, 40), "en", "web"),
    (None, generate_text(908, 40), "en", "web"),
    (None, generate_text(910, 40), "en", "web"),
    (None, None, None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def make_document_rows(
    texts: Iterable[str | None],
    first_id: int = 0,
    lang: str = "en",
    source: str = "web",
) -> list[tuple]:
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts, first_id)]


def add_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("theirs").alias(name) for name in [*CONFLICTING_COLUMNS, *extra_cols]),
    )


def apply_and_check_passthrough(
    operator: Callable[[DataFrame], DataFrame], df: DataFrame, *replaced_cols: str
) -> list[Row]:
    """Apply an operator that adds columns and assert that it preserves every row and column except `replaced_cols`."""
    input_df = add_conflicting_columns(
        df, *(name for name in replaced_cols if name not in df.columns)
    )
    result = operator(input_df).collect()
    passthrough_cols = [name for name in input_df.columns if name not in replaced_cols]
    assert bag([str(row[name]) for name in passthrough_cols] for row in result) == bag(
        [str(row[name]) for name in passthrough_cols] for row in input_df.collect()
    )
    return result
