"""Tests for queries with no single exact result: sketches, predictions, previews and exports."""

import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_multiset, connect_duckdb
from tests.measuring import rows_moved
from triloom.operators.sketches import find_frequent_values
from triloom.plans import inventory
from triloom.plans.app_store import suggestions
from triloom.plans.app_store.reports import PRICE_QUANTILES, approx_price_quantiles
from triloom.plans.college import recommendations
from triloom.plans.college.model import read_imported_tables
from triloom.plans.college.reports import class_records_export
from triloom.plans.texts.words import approx_frequent_words
from triloom.scratch import materialize
from triloom.session import configured
from triloom.sources.tables import read_table


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def read_single_report(warehouse) -> dict:
    (file,) = Path(warehouse.root, "reports").glob("[!.]*.json")
    return json.loads(file.read_text())


def test_column_cardinality(spark, data):
    profiles = inventory.approx_column_cardinality(spark, data).collect()
    sql = connect_duckdb(data).sql
    assert len(profiles) == 15
    for table_name, column, row_count, null_count, estimate in profiles:
        count_exprs = f"count(*), count(*) - count({column}), count(DISTINCT {column})"
        (exact,) = sql(f"SELECT {count_exprs} FROM {table_name}").fetchall()
        assert (row_count, null_count, estimate) == (
            *exact[:2],
            pytest.approx(exact[2], rel=0.05),
        )


def test_frequent_words(spark, data, at_scale):
    texts = (
        connect_duckdb(data)
        .sql("SELECT text FROM documents WHERE text IS NOT NULL")
        .fetchall()
    )
    counts = Counter(word for (text,) in texts for word in text.split())
    margin = counts.total() * 0.0005
    estimates = dict(approx_frequent_words(spark, data).collect())
    assert {
        word for word, count in counts.items() if count >= 2 * margin
    } <= estimates.keys()
    for word, estimate in estimates.items():
        assert counts[word] >= margin >= abs(estimate - counts[word])


def test_frequent_values_includes_value_at_support_threshold(spark):
    word = (
        F.when(F.col("id") < 1_000, "edge")
        .otherwise(F.col("id").cast("string"))
        .alias("word")
    )
    ((value, estimate),) = find_frequent_values(
        spark.range(10**6).select(word), "word", 0.001
    ).collect()
    assert value == "edge" and abs(estimate - 1_000) <= 500


def test_price_quantiles(spark, data):
    prices = connect_duckdb(data).sql("""
        SELECT category_id, list(price ORDER BY price)
        FROM (SELECT DISTINCT category_id, app_id FROM app_details WHERE kind = 'apps_categories')
        JOIN pricing_plans USING (app_id)
        WHERE category_id IS NOT NULL AND price > 0 AND isfinite(price)
        GROUP BY category_id
        """)
    prices, quantiles = (
        dict(prices.fetchall()),
        approx_price_quantiles(spark, data).collect(),
    )
    assert_same_rows(
        [row[:2] for row in quantiles], [(c, len(p)) for c, p in prices.items()]
    )
    for row in quantiles:
        n = row.paid_plans
        for name, quantile in PRICE_QUANTILES.items():
            ranked = enumerate(prices[row.category_id], start=1)
            assert row[name] in [
                p for rank, p in ranked if abs(rank - quantile * n) <= n / 100 + 1
            ]


def test_preview_returns_subset_of_source_rows(spark, awkward_data):
    rows = inventory.table_preview(spark, awkward_data).collect()
    for name, source_df in read_imported_tables(spark, awkward_data).items():
        records = {
            row.position: json.loads(row.record)
            for row in rows
            if row.table_name == name
        }
        assert sorted(records) == [1, 2, 3, 4, 5]
        parsed = [
            list(map(record.get, source_df.columns)) for record in records.values()
        ]
        assert to_multiset(parsed) <= to_multiset(source_df)


def test_exported_records_round_trip(spark, awkward_data):
    exported = {
        row.row_no: row for row in class_records_export(spark, awkward_data).collect()
    }
    for row in read_table(spark, awkward_data, "class_rows").collect():
        _, key, record = exported.pop(row.row_no)
        non_null_columns = [
            name for name in ("cno", "cname", "credits") if row[name] is not None
        ]
        assert list(json.loads(record).items()) == [
            (name, row[name]) for name in non_null_columns
        ]
        assert key == row.cno
    assert not exported


def validate_and_count_hits(enrolments_df, recommendations_df) -> tuple[int, int, int]:
    """Validate each student's recommendations; return holdout, hit and baseline hit counts."""
    enrolments, holdout = defaultdict(dict), {}
    for row in sorted(enrolments_df.collect()):
        if row.sid not in (None, "sid") and row.cno is not None:
            enrolments[row.sid][row.cno] = row.row_no
    for sid, classes in enrolments.items():
        if len(classes) >= 3:
            holdout[sid] = max(classes, key=classes.get)
            del classes[holdout[sid]]
    enrolment_counts = Counter(
        cno for classes in enrolments.values() for cno in classes
    )
    popular_classes = sorted(
        enrolment_counts, key=lambda cno: (-enrolment_counts[cno], cno)
    )

    rows_by_sid = defaultdict(list)
    hits = 0
    baseline_hits = 0
    for row in sorted(recommendations_df.collect()):
        rows_by_sid[row.sid].append(row)
    assert rows_by_sid.keys() <= enrolments.keys()
    for sid, classes in enrolments.items():
        eligible, rows = [
            cno for cno in popular_classes if cno not in classes
        ], rows_by_sid[sid]
        assert [row.position for row in rows] == list(range(1, len(eligible[:5]) + 1))
        assert len({row.cno for row in rows} & set(eligible)) == len(rows)
        assert all(a.score >= b.score >= 0 for a, b in zip(rows, rows[1:]))
        hits += holdout.get(sid) in [row.cno for row in rows]
        baseline_hits += holdout.get(sid) in eligible[:5]
    return len(holdout), hits, baseline_hits


def test_recommendations_outperform_popularity_baseline(spark, medium_data, warehouse):
    input_df = read_table(spark, medium_data, "class_rows")
    recommendations_df = recommendations.recommend_classes(input_df, warehouse)
    num_holdout, hits, baseline_hits = validate_and_count_hits(
        input_df, recommendations_df
    )
    assert hits > baseline_hits
    rates = {
        "hit_rate": hits / num_holdout,
        "most_taken_hit_rate": baseline_hits / num_holdout,
    }
    assert read_single_report(warehouse) == pytest.approx(
        {"withheld_pairs": num_holdout, **rates}
    )


def test_recommendations_do_not_depend_on_partitioning(spark, awkward_data, request):
    expected_df = recommendations.class_recommendations(spark, awkward_data)
    validate_and_count_hits(read_table(spark, awkward_data, "class_rows"), expected_df)
    request.getfixturevalue("at_scale")
    assert_same_rows(
        recommendations.class_recommendations(spark, awkward_data), expected_df
    )


def test_recommendations_fall_back_to_popular_classes(table, warehouse):
    enrolments = {
        "pair": "AB",
        "half": "A",
        "loner": "Z",
        "keen": "ACDEFGQ",
        "c": "C",
        "d": "D",
    }
    pairs = [(sid, cno) for sid, classes in enrolments.items() for cno in classes]
    rows = [(row_no, *pair) for row_no, pair in enumerate(pairs)]
    input_df = table("row_no int, sid string, cno string", *rows)
    validate_and_count_hits(
        input_df, recommendations.recommend_classes(input_df, warehouse)
    )


def test_recommendations_bound_shuffled_rows_per_enrolment(spark, warehouse):
    columns = (
        "id AS row_no",
        "string(id div 20) AS sid",
        "string(pmod(hash(id), 1000)) AS cno",
    )
    input_df = materialize(spark.range(20_000).selectExpr(*columns))
    auto_broadcast_disabled = configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with auto_broadcast_disabled, rows_moved(spark) as metrics:
        recommendations_df = recommendations.recommend_classes(input_df, warehouse)
    validate_and_count_hits(input_df, recommendations_df)
    assert metrics["shuffled"] < 19 * 20_000


def test_every_described_app_gets_category_from_training_set(
    spark, awkward_data, at_scale
):
    described_apps = connect_duckdb(awkward_data).sql("""
        SELECT app_id, list(category_id) FILTER (kind = 'apps_categories' AND category_id NOT NULL)
        FROM app_details
        WHERE app_id IN (SELECT id FROM apps)
        GROUP BY app_id
        HAVING bool_or(kind = 'key_benefits' AND coalesce(title, description) IS NOT NULL)
        """)
    labels = dict(described_apps.fetchall())
    rows = suggestions.app_category_suggestions(spark, awkward_data).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(app, bool(ids)) for app, ids in labels.items()]
    )
    train_labels = {
        label for row in rows if not row.held_out for label in labels[row.app_id] or ()
    }
    assert all(
        row.category_id in train_labels and 0 <= row.confidence <= 1 for row in rows
    )


def test_classifier_uses_terms_shared_by_many_categories(spark, warehouse):
    apps_df = spark.range(20_000).selectExpr("string(id) AS app_id", "id % 1600 AS n")
    tables = {
        "apps": apps_df.selectExpr("app_id AS id"),
        "apps_categories": apps_df.selectExpr("app_id", "string(n) AS category_id"),
        "key_benefits": apps_df.selectExpr(
            "app_id",
            "'row' || (n div 40) AS title",
            "'column' || (n % 40) AS description",
        ),
    }
    suggestions.suggest_categories(tables, warehouse)
    assert read_single_report(warehouse)["accuracy"] >= 0.9


def test_category_scores_are_aggregated_within_partition(spark):
    apps_df = spark.range(500).selectExpr("string(id) AS app_id")
    vocab = spark.range(8).selectExpr("string(id) AS term")
    sizes = spark.range(100).selectExpr("string(id) AS category_id", "5L AS apps")
    votes = vocab.crossJoin(sizes).selectExpr(
        "term", "category_id", "bigint(category_id) AS votes"
    )
    model = suggestions.CategoryModel(materialize(votes), materialize(sizes))
    terms_df = materialize(apps_df.crossJoin(vocab).repartition(4, "app_id", "term"))
    with rows_moved(spark) as metrics:
        predictions = model.suggest(apps_df, terms_df).collect()
    assert [row.category_id for row in predictions] == ["99"] * 500
    assert metrics["shuffled"] < 2 * 500 * 8
