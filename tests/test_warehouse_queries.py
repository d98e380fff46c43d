"""Reconcile audits, alerts and the news pipeline with the queries they are built from."""

import json
from collections import defaultdict

from tests.support import by_hand
from tests.support.compare import (
    assert_same_rows,
    parametrize_queries,
    collect_dicts,
    run_reference_sql,
)
from tests.support.rows import NOW, read_snapshot_rows, write_snapshot
from tickwire.ingest.queries import parse_any_feed
from tickwire.sources.snapshot import EARLIER_RUN_TIME

ALERT_KEY = (
    "table_name",
    "column_name",
    "metric",
    "source",
    "sentiment",
    "bucket_date",
)
DECLARED_KEYS = {
    "raw_candles": "_id symbol interval open_time close_time open high low close volume"
    " quote_asset_volume number_of_trades taker_buy_base_asset_volume"
    " taker_buy_quote_asset_volume created_at",
    "raw_articles": "_id guid source title link description pub_date categories created_at",
}
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


def expected_anomalies(snapshot, run_time):
    for check in ("volume", "column", "all_columns", "dimension"):
        for row in run_reference_sql(snapshot, f"{check}_anomalies"):
            table = {None: "candles", "all": "articles"}.get(
                row.get("sentiment"), "enriched_news"
            )
            row.setdefault("table_name", table)
            key = {"check_name": f"{check}_anomalies"} | {
                name: row.get(name) for name in ALERT_KEY
            }
            observed = float(row.get("row_count", row.get("metric_value")))
            details = {
                "observed": observed,
                "history_mean": row["history_mean"],
                "raised_at": run_time,
            }
            if row["is_anomaly"]:
                yield tuple(key.values()), key | details


@parametrize_queries("anomaly_alerts")
def test_anomaly_alert_is_raised_on_first_detection(snapshot, result, tmp_path):
    earlier_tables = {
        name: [
            row
            for row in read_snapshot_rows(snapshot, name)
            if row["process_at"] < EARLIER_RUN_TIME
        ]
        for name in ("candles", "articles")
    }
    first_run_alerts = dict(
        expected_anomalies(write_snapshot(tmp_path, **earlier_tables), EARLIER_RUN_TIME)
    )
    assert_same_rows(
        result, (dict(expected_anomalies(snapshot, NOW)) | first_run_alerts).values()
    )


def get_key_types(json_text, declared_keys):
    try:
        document = json.loads(json_text, parse_constant=int)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return {"$": "invalid"}
    observed_types = {
        key: JSON_TYPES.get(type(value), "number") for key, value in document.items()
    }
    return dict.fromkeys(declared_keys, "missing") | observed_types


@parametrize_queries("raw_schema_drift")
def test_schema_drift_counts_match_python_json_parser(snapshot, result):
    load_times = defaultdict(list)
    for table, keys in DECLARED_KEYS.items():
        for row in read_snapshot_rows(snapshot, table):
            for key, json_type in get_key_types(row["data"], keys.split()).items():
                load_times[table, key, json_type, key in keys.split()].append(
                    row["process_at"]
                )
    expected = [
        (*key, len(times), min(times), max(times)) for key, times in load_times.items()
    ]
    assert sorted(tuple(row.values()) for row in result) == sorted(expected)


@parametrize_queries("audit_warehouse")
def test_warehouse_audit_counts_match_individual_audits(snapshot, result):
    audits = {(row["phase"], row["kind"], row["audit"]): row for row in result}
    assert len(audits) == len(result) == 18
    assert audits["before", "candles", "late"]["findings"] == len(
        run_reference_sql(snapshot, "late_candles")
    )
    for record_type in ("candles", "articles"):
        freshness, failures, backlog = (
            [
                row
                for row in run_reference_sql(snapshot, name)
                if next(iter(row.values())).endswith(record_type)
            ]
            for name in ("source_freshness", "failing_rows", "layer_backlog")
        )
        expected = {
            "freshness": sum(row["status"] != "pass" for row in freshness),
            "failing": len(failures),
            "unloaded": sum(
                r["id_count"] for r in backlog if r["in_docs"] and not r["in_raw"]
            ),
            "stranded": sum(row["stranded_count"] for row in backlog),
        }
        assert {
            name: audits["before", record_type, name]["findings"] for name in expected
        } == expected
        (table_status,) = (row["status"] for row in freshness if row["series"] is None)
        assert audits["before", record_type, "freshness"]["status"] == table_status
        assert audits["before", record_type, "failing"]["status"] == (
            "error" if failures else "pass"
        )
        assert audits["after", record_type, "unloaded"]["status"] == "pass"


@parametrize_queries("feeds_to_enriched_news")
def test_enriches_first_occurrence_of_each_new_article(spark, snapshot, result):
    existing_guids = {
        document["guid"] for document in read_snapshot_rows(snapshot, "article_docs")
    }
    new_entries = (
        row
        for row in collect_dicts(parse_any_feed(spark, snapshot))
        if row["guid"] not in existing_guids
    )
    order_by = ("fetched_at", "table_name", "payload_id", "position")
    article_columns = (
        "guid",
        "source",
        "title",
        "link",
        "description",
        "pub_date",
        "categories",
    )
    expected = [
        {name: row[name] for name in article_columns}
        | {"created_at": row["fetched_at"], "process_at": NOW}
        for row in by_hand.deduplicate_rows(new_entries, "guid", min, order_by)
    ]
    if any(
        row["process_at"] >= NOW for row in read_snapshot_rows(snapshot, "articles")
    ):
        expected = []  # Staging only reads loads newer than its high-water mark
    compared_columns = (*article_columns, "created_at", "process_at")
    assert_same_rows(
        [{name: row[name] for name in compared_columns} for row in result], expected
    )
