"""Evaluate the models against simple baselines on held-out data and check for leakage of future data."""

from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from chronoloom.operators.classifier import Classifier
from chronoloom.plans.models import queries
from chronoloom.plans.models.accounts import predict_closures
from chronoloom.plans.models.contacts import predict_contact_quality
from chronoloom.plans.models.products import predict_stock_outs
from chronoloom.plans.parties.matching import predict_master_links
from chronoloom.plans.parties.queries import master_data_rebuild, party_match_model
from chronoloom.plans.phones.contacts import PartyData
from chronoloom.plans.phones.sql import IS_LOCAL
from chronoloom.plans.warehouse.log import read_log
from chronoloom.plans.warehouse.sql import IS_LAST
from chronoloom.sources.inputs import read_source
from tests.support import bag, data_dir, run_duckdb_query, create_df


def compute_model_mse(rows: list[tuple]) -> float:
    """Return the mean squared error of rows whose last two fields are the label and the predicted probability."""
    assert all(0 <= row[-1] <= 1 for row in rows)
    return fmean((row[-1] - row[-2]) ** 2 for row in rows)


def compute_baseline_mse(
    train_rows: list[tuple], test_rows: list[tuple], group_key: slice
) -> float:
    """Return the MSE of predicting each group's positive rate in the training rows. The label is the last field."""
    labels_by_group = defaultdict(list)
    for row in train_rows:
        labels_by_group[row[group_key]].append(row[-1])
    group_rates = {key: fmean(values) for key, values in labels_by_group.items()}
    overall_rate = fmean(row[-1] for row in train_rows)
    return fmean(
        (group_rates.get(row[group_key], overall_rate) - row[-1]) ** 2
        for row in test_rows
    )


def get_predictions_by_key(rows) -> dict:
    return {row[0]: row[-1] for row in rows}


def query_labeled_products(folder: str, day: str) -> list[tuple]:
    return run_duckdb_query(
        folder,
        f"""SELECT id, status_nm, id IN (
                SELECT id FROM cdc_tracking_products WHERE operation_type = 'U' AND status_nm = 'out of stock'
                   AND load_dttm >= DATE '{day}' AND load_dttm < DATE '{day}' + 7)
            FROM cdc_tracking_products WHERE load_dttm < DATE '{day}'
            QUALIFY {IS_LAST} AND operation_type <> 'D' AND status_nm IS DISTINCT FROM 'out of stock'""",
    )


def query_labeled_accounts(folder: str, year: int) -> list[tuple]:
    return run_duckdb_query(
        folder,
        f"""SELECT account_num, min(dict_balance_account_2_cd) FILTER (known), bool_or(dict_status_cd = 'CLS')
            FROM (SELECT *, effective_from_date < DATE '{year}-02-01' AS known FROM bank_account)
            WHERE effective_from_date < DATE '{year + 1}-02-01'
            GROUP BY account_num HAVING bool_and(dict_status_cd <> 'CLS') FILTER (known)""",
    )


def query_labeled_contacts(folder: str, train: bool) -> list[tuple]:
    return run_duckdb_query(
        folder,
        f"""SELECT counterparty_rk, contact_desc, contact_type_cd, src_cd, trust_system_flg, effective_from_date,
                   contact_quality_code IN ('GOOD', 'GOOD;;', 'GOOD_REPLACED_CODE') AS is_good
            FROM (SELECT DISTINCT * FROM counterparty_contact)
            WHERE ((is_good IS NOT NULL AND effective_from_date < DATE '2024-01-01') IS TRUE) = {train}""",
    )


def test_stock_out_model_beats_baseline_without_data_leakage(spark):
    folder = data_dir("sf0.1")
    scored = queries.stock_out_model(spark, folder).collect()
    test_rows = query_labeled_products(folder, "2025-01-25")
    assert bag(row[:-1] for row in scored) == bag(test_rows)
    assert compute_model_mse(scored) < compute_baseline_mse(
        query_labeled_products(folder, "2025-01-18"), test_rows, slice(1, 2)
    )

    pre_cutoff = read_log(spark, folder).where("load_dttm < TIMESTAMP_NTZ '2025-01-25'")
    leak_free_scored = predict_stock_outs(pre_cutoff, datetime(2025, 1, 25)).collect()
    assert get_predictions_by_key(leak_free_scored) == pytest.approx(
        get_predictions_by_key(scored), abs=1e-5
    )


def test_closure_model_beats_baseline_without_data_leakage(spark):
    folder = data_dir("sf0.1")
    scored = queries.account_closure_model(spark, folder).collect()
    test_rows = query_labeled_accounts(folder, 2024)
    assert bag(row[:-1] for row in scored) == bag(test_rows)
    assert compute_model_mse(scored) < compute_baseline_mse(
        query_labeled_accounts(folder, 2023), test_rows, slice(1, 2)
    )

    pre_cutoff = read_source(spark, folder, "bank_account").where(
        "effective_from_date < '2024-02-01'"
    )
    pre_cutoff = pre_cutoff.drop(
        "account_close_date", "effective_to_date", "deleted_flg"
    )
    leak_free_scored = predict_closures(
        pre_cutoff.union(pre_cutoff), date(2024, 2, 1)
    ).collect()
    assert get_predictions_by_key(leak_free_scored) == pytest.approx(
        get_predictions_by_key(scored), abs=1e-5
    )


def test_contact_quality_model_beats_baseline_without_label_leakage(spark):
    folder = data_dir("sf0.01")
    scored = queries.contact_quality_model(spark, folder).collect()
    test_rows = query_labeled_contacts(folder, train=False)
    assert bag(row[:-1] for row in scored) == bag(test_rows)
    labeled = [row for row in scored if row.is_good is not None]
    baseline_mse = compute_baseline_mse(
        query_labeled_contacts(folder, train=True),
        [row[:-1] for row in labeled],
        slice(3, 5),
    )
    assert compute_model_mse(labeled) < 0.8 * baseline_mse

    train_labels = F.when(
        F.expr("effective_from_date < '2024-01-01'"), F.col("contact_quality_code")
    )
    masked_contacts = read_source(spark, folder, "counterparty_contact").withColumn(
        "contact_quality_code", train_labels
    )
    leak_free_scored = predict_contact_quality(
        masked_contacts, date(2024, 1, 1)
    ).collect()
    assert {row[:6]: row.p_good for row in leak_free_scored} == pytest.approx(
        {row[:6]: row.p_good for row in scored}, abs=1e-5
    )


def test_party_match_model_beats_name_matching_without_data_leakage(spark):
    folder = data_dir("sf0.01")
    predictions = party_match_model(spark, folder).collect()
    unlinked_sql = f"""
        SELECT DISTINCT counterparty_rk FROM counterparty WHERE {IS_LOCAL}
        EXCEPT
        SELECT counterparty_rk FROM counterparty_x_uniq_counterparty WHERE effective_from_date < DATE '2024-01-01'"""
    assert bag(row[:1] for row in predictions) == bag(
        run_duckdb_query(folder, unlinked_sql)
    )
    assert all((row.proposed_rk is None) == (row.score is None) for row in predictions)

    links = set(
        run_duckdb_query(
            folder,
            "SELECT counterparty_rk, uniq_counterparty_rk FROM counterparty_x_uniq_counterparty",
        )
    )
    labeled_keys = {local for local, _ in links}

    def count_net_correct(rows) -> int:
        return sum(
            1 if row[:2] in links else -1
            for row in rows
            if row[0] in labeled_keys and row[1] is not None
        )

    name_match_sql = f"""
        WITH names AS (SELECT *, replace(lower(counterparty_name), ' ', '') AS name FROM counterparty WHERE name <> '')
        SELECT l.counterparty_rk, min(m.counterparty_rk) FROM names l JOIN names m USING (name)
        WHERE m.src_cd = 'MDMP' AND l.counterparty_rk IN ({unlinked_sql})
        GROUP BY ALL HAVING count(DISTINCT m.counterparty_rk) = 1"""
    assert count_net_correct(predictions) > 1.1 * count_net_correct(
        run_duckdb_query(folder, name_match_sql)
    )

    data = PartyData.in_folder(spark, folder)
    pre_cutoff = replace(
        data, bridge=data.bridge.where("effective_from_date < '2024-01-01'")
    )
    leak_free_predictions = predict_master_links(pre_cutoff, date(2024, 1, 1))
    assert bag(leak_free_predictions.drop("score")) == bag(
        row[:2] for row in predictions
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_models_handle_edge_case_and_empty_tables(spark, request, tables):
    folder = request.getfixturevalue(tables)
    for query, expected in [
        (queries.stock_out_model, query_labeled_products(folder, "2025-01-25")),
        (queries.account_closure_model, query_labeled_accounts(folder, 2024)),
        (queries.contact_quality_model, query_labeled_contacts(folder, train=False)),
    ]:
        scored = query(spark, folder).collect()
        assert bag(row[:-1] for row in scored) == bag(expected) and all(
            0 <= row[-1] <= 1 for row in scored
        )
    assert set(
        bag(party_match_model(spark, folder).select("counterparty_rk")).values()
    ) <= {1}
    bridge_rows = run_duckdb_query(folder, "FROM counterparty_x_uniq_counterparty")
    assert master_data_rebuild(spark, folder).where(
        "change <> 'opened'"
    ).count() == len(bridge_rows)


def test_classifier_treats_null_as_category_and_scores_unseen_values_neutrally(spark):
    examples = (
        [("a", True)] * 90
        + [("a", False)] * 10
        + [(None, True)] * 10
        + [(None, False)] * 90
    )
    classifier = Classifier.fit(
        create_df(spark, examples, "kind string, outcome boolean"),
        {"kind": "kind"},
        "outcome",
    )
    scores = dict(
        classifier.score(
            create_df(spark, [("a",), (None,), ("unseen",)], "kind string"), "p"
        ).collect()
    )
    assert scores == pytest.approx({"a": 0.9, None: 0.1, "unseen": 0.5}, abs=0.03)
