"""Tests for retail job outputs, parameter handling and idempotency."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyfold.functions.months import ChurnPeriods
from tallyfold.plans.retail import (
    churn,
    churn_models,
    ingest,
    insights,
    ledger,
    lines,
    personas,
    sql,
)
from tallyfold.sources import schemas
from tests.awkward_tables import (
    RETAIL_CSV_FILES,
    INVOICE_LINES,
    RESENT_LINES,
    make_invoice_line,
    make_resent_line,
)
from tests.support import (
    assert_matches_sql,
    read_csv_lines,
    compute_accuracy_lift,
    write_input_table,
    to_sorted_rows,
    settings,
)


def test_ingest_splits_accepted_and_quarantined_records_idempotently(
    spark, awkward_data, tmp_path
):
    for _ in range(2):
        ingest.retail_csv_ingest(spark, awkward_data, str(tmp_path))
    accepted = pd.read_parquet(tmp_path / "records" / "outcome=accepted").sort_values(
        "record_id"
    )
    assert len(accepted) == 6 and accepted.description.iloc[0] == 'CUP, 9" TALL'
    quarantined = pd.read_parquet(tmp_path / "records" / "outcome=quarantined")
    assert quarantined.status.value_counts().to_dict() == {
        "bad_number": 9,
        "malformed": 6,
    }
    assert all(
        RETAIL_CSV_FILES[r.file_name][r.record_no] == r.raw_line
        for r in quarantined.itertuples()
    )


def test_customer_insights_runs_end_to_end_on_csv_files(spark, awkward_data, tmp_path):
    (tmp_path / "exports").mkdir()
    for name, records in RETAIL_CSV_FILES.items():
        (tmp_path / "exports" / name).write_text("\n".join(records) + "\n")
    inputs = {"retail_csv": str(tmp_path / "exports")}
    output_dir = tmp_path / "out"
    headline_df = insights.customer_insights_job(spark, inputs, str(output_dir))
    assert_matches_sql(headline_df, sql.CUSTOMER_INSIGHTS_HEADLINE, awkward_data)
    assert {path.parent.name for path in output_dir.glob("*/_SUCCESS")} == {
        "records",
        "retail_report",
        "customer_activity_summary",
        "retail_spend_histograms",
        "retail_bar_series",
        "retail_bubble_grid",
        "favourite_words",
        "customer_personas",
        "customer_churn",
        "churned_customers",
    }
    assert len(list(output_dir.glob("retail_report/level=*"))) == 5


def test_csv_exports_use_source_column_headers(spark, awkward_data, tmp_path):
    lines.clean_lines_export(spark, awkward_data, str(tmp_path))
    churn.churn_training_table(spark, awkward_data, str(tmp_path))
    assert read_csv_lines(tmp_path / "clean_lines")[0] == (
        "line_no,Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country,"
        "month,value_m"
    )
    header, _ = read_csv_lines(tmp_path / "labelled_invoices")
    assert header == "Invoice,ValueM,InvoiceDate,Customer ID,Churn"


def test_churn_accepts_custom_periods_and_writes_customers_and_counts(
    spark, awkward_data, tmp_path
):
    periods = ChurnPeriods.parse("2009-12:2010-12,2011-12:2012-01")
    status_df = churn.customer_churn(
        spark, awkward_data, str(tmp_path), periods=periods
    )
    churned_by_customer = dict(status_df["customer_id", "churned"].collect())
    assert churned_by_customer == {1: False, 5: False, 10: True, 11: True}
    assert sorted(read_csv_lines(tmp_path / "churned_customers")[1]) == ["10", "11"]
    assert read_csv_lines(tmp_path / "reports" / "churn_counts")[1] == ["4,2,2"]


def test_top_word_ties_are_broken_by_first_occurrence(spark, tmp_path):
    rows = [
        make_invoice_line(9, description="a b"),
        make_invoice_line(2, description="z b a z"),
    ]
    inputs = write_input_table(tmp_path, schemas.RETAIL_LINES, rows)
    ranking = sorted(personas.customer_top_words(spark, inputs).collect())
    assert [row.word for row in ranking] == ["z", "b", "a"]
    filtered_df = personas.personas_without_stop_words(spark, inputs, stop_words=["Z"])
    assert to_sorted_rows(filtered_df) == [(1, "b", 1)]


def test_description_chunks_concatenate_to_full_text(spark, awkward_data):
    chunks_df = personas.customer_descriptions(spark, awkward_data, piece_size=7)
    _, chunk_numbers, sizes, texts = zip(
        *sorted(chunks_df.where("customer_id = 11").collect()), strict=True
    )
    assert chunk_numbers == (1, 2, 3, 4, 5, 6) and sizes == (7, 7, 7, 7, 7, 5)
    assert " ".join(texts) == " ".join(f"JUG w{n % 5}" for n in range(40))


def test_upsert_is_order_independent_and_idempotent(spark, awkward_data, tmp_path):
    output_dir = str(tmp_path / "out")
    inputs = write_input_table(tmp_path, schemas.RETAIL_LINES, INVOICE_LINES)
    for export_no in (2, 4, 1, 3, 2):
        write_input_table(
            tmp_path,
            schemas.RETAIL_RESENDS,
            [row for row in RESENT_LINES if row[1] == export_no],
        )
        ledger.retail_lines_upsert(spark, inputs, output_dir)
    assert_matches_sql(
        ledger.open_lines_table(spark, output_dir).read(),
        sql.CURRENT_LINES,
        awkward_data,
    )


def test_refresh_updates_inserts_and_deletes_summary_rows_idempotently(spark, tmp_path):
    existing_lines = [
        make_invoice_line(1, price=1e18),
        make_invoice_line(2, price=0.25),
        make_invoice_line(3, country="Gone"),
        make_invoice_line(4, country="Same"),
    ]
    write_input_table(tmp_path, schemas.RETAIL_LINES, existing_lines)
    inputs = write_input_table(
        tmp_path,
        schemas.RETAIL_RESENDS,
        [make_resent_line(1, 1), make_resent_line(1, 3, country="New")],
    )
    output_dir = tmp_path / "out"
    first_run = to_sorted_rows(
        ledger.country_month_refresh(spark, inputs, str(output_dir))
    )
    second_run = to_sorted_rows(
        ledger.country_month_refresh(spark, inputs, str(output_dir))
    )
    assert first_run == second_run and ("Gone", "12/2010", 1, 1.0, 0, 0.0) in first_run
    assert to_sorted_rows(
        ledger.open_summary_table(spark, str(output_dir)).read().drop("month")
    ) == [
        ("Aland", 2, 1.25),
        ("New", 1, 1.0),
        ("Same", 1, 1.0),
    ]
    change_counts = [
        len(pd.read_parquet(output_dir / f"country_month_summary/changes/{n}"))
        for n in (1, 2)
    ]
    assert change_counts == [3, 0]


def test_train_test_split_writes_all_rows_and_columns(spark, small_data, tmp_path):
    split_df = churn_models.train_test_split(
        spark, small_data, str(tmp_path), test_share=0.25
    )
    partitions = [
        pd.read_parquet(tmp_path / "invoices" / f"side={side}")
        for side in ("train", "test")
    ]
    assert [list(partition) for partition in partitions] == [
        list(schemas.LABELLED_INVOICES.columns)
    ] * 2
    assert (
        len(partitions[1]) == -(-split_df.count() // 4)
        and sum(map(len, partitions)) == split_df.count()
    )


def test_churn_model_fits_on_training_set_only(spark, medium_data, tmp_path):
    result_df = churn_models.churn_model(spark, medium_data)
    test, train = (group for _, group in result_df.toPandas().groupby("side"))
    assert compute_accuracy_lift(test.churn, test.prediction) >= 0.1
    assert (train.churn == train.prediction).mean() > 0.99

    invoices_df = spark.read.parquet(f"{medium_data}/labelled_invoices.parquet")
    is_test = col("invoice").isin(test.invoice.tolist())
    flipped_df = invoices_df.withColumn(
        "churn", F.abs(col("churn") - is_test.cast("int"))
    )
    flipped_df.repartition(3).write.parquet(str(tmp_path / "labelled_invoices.parquet"))
    rerun_df = churn_models.churn_model(spark, str(tmp_path))
    assert to_sorted_rows(rerun_df.drop("churn")) == to_sorted_rows(
        result_df.drop("churn")
    )


def many_invoices(random):
    values, noise = random.lognormal(size=(2, 42_000))
    labels = (values > noise).astype(int)
    return [(n, values[n], n % 12 + 1, n % 997, labels[n]) for n in range(len(values))]


def many_customers(random):
    prices, noise = random.lognormal(size=(2, 42_000))
    purchases = [
        (customer_id, "01/12/2010 08:00") for customer_id in range(len(prices))
    ]
    purchases += [
        (customer_id, "01/09/2011 08:00")
        for customer_id in np.flatnonzero(prices > noise).tolist()
    ]
    return [
        make_invoice_line(
            line_no,
            invoice=str(line_no),
            date=date,
            price=prices[customer_id],
            customer=customer_id,
        )
        for line_no, (customer_id, date) in enumerate(purchases)
    ]


@pytest.mark.parametrize(
    ("job", "table", "make_rows"),
    [
        (churn_models.churn_model, schemas.LABELLED_INVOICES, many_invoices),
        (churn_models.churn_risk_from_history, schemas.RETAIL_LINES, many_customers),
    ],
)
def test_churn_models_are_independent_of_partitioning(
    spark, tmp_path, monkeypatch, job, table, make_rows
):
    inputs = write_input_table(tmp_path, table, make_rows(np.random.default_rng(0)))
    result_df = job(spark, inputs)
    assert result_df.where("side = 'train'").count() > 20_000
    expected = to_sorted_rows(result_df)
    monkeypatch.setattr("tallyfold.learning.blocks.task_count", lambda *_: 7)
    with settings(spark, {"spark.sql.shuffle.partitions": 11}):
        assert to_sorted_rows(job(spark, inputs)) == expected


def test_churn_model_reads_exported_training_table(spark, medium_data, tmp_path):
    training_df = churn.churn_training_table(spark, medium_data, str(tmp_path)).dropna()
    result_df = churn_models.churn_model(spark, str(tmp_path))
    assert to_sorted_rows(result_df.select("invoice", "churn")) == to_sorted_rows(
        training_df.select("invoice", "churn")
    )
    test, train = (group for _, group in result_df.toPandas().groupby("side"))
    assert test.invoice.str.startswith("R").any() and len(test) - len(train) in (0, 1)
    assert (train.churn == train.prediction).all() and test.prediction.notna().all()


def test_churn_model_supports_arbitrary_class_labels(spark, tmp_path):
    rows = [
        (invoice, float(invoice % 3), 1, 7, (-1, 1, 5)[invoice % 3])
        for invoice in range(60)
    ]
    result_df = churn_models.churn_model(
        spark, write_input_table(tmp_path, schemas.LABELLED_INVOICES, rows)
    )
    assert result_df.where("churn = prediction").count() == 60


def test_churn_model_rejects_label_as_feature(spark, small_data):
    with pytest.raises(ValueError, match="label"):
        churn_models.churn_model(spark, small_data, features=["value_m", "churn"])


def test_risk_equals_leaf_training_churn_rate_and_ranks_churners_higher(
    spark, medium_data
):
    customers = churn_models.churn_risk_from_history(spark, medium_data).toPandas()
    test, train = (group for _, group in customers.groupby("side"))
    churn_rates = train.groupby("risk").churn.mean()
    assert churn_rates.tolist() == pytest.approx(churn_rates.index.tolist())
    churned, retained = (test.risk[test.churn == label].to_numpy() for label in (1, 0))
    assert (churned[:, None] > retained).mean() + (
        churned[:, None] == retained
    ).mean() / 2 >= 0.6


def test_purchase_history_covers_first_period_only(spark, awkward_data):
    history_df = churn_models.churn_risk_from_history(spark, awkward_data).drop(
        "side", "risk"
    )
    assert sorted(history_df.collect()) == [
        (1, 1, 21.0, 5, 1),
        (3, 1, 2.0, 0, 1),
        (5, 1, 151.0, 16, 0),
        (11, 7, 40.0, 5, 1),
    ]


@pytest.mark.parametrize(
    "job", [churn_models.churn_model, churn_models.churn_risk_from_history]
)
def test_churn_models_accept_empty_tables(spark, empty_data, job):
    assert job(spark, empty_data).count() == 0
