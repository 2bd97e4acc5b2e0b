"""Job outputs: ingest counts, exports, fact reruns, rule import, intents, plan shape."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopframe.operators import intents as N
from shopframe.operators import reports as R
from shopframe.plans import catalog, intents, quality, reports, tables
from shopframe.plans.outputs import run_folder
from shopframe.sources import conform
from shopframe.sources import exports as X
from shopframe.sources.tables import Tables, read_table


def test_ingest_counts_add_up(spark, sf001):
    rows = {r.table_name: r for r in quality.ingest_shop_tables(spark, sf001).collect()}
    assert len(rows) == 12
    for r in rows.values():
        assert r.rows_read == r.rows_written + r.rows_quarantined + r.rows_deduplicated
    assert rows["punches"].rows_deduplicated > 0 and rows["order_lines"].rows_quarantined > 0


def test_product_export_round_trips_through_csv(spark, sf001):
    rows = X.product_export_rows(Tables(spark, sf001).products)
    folder = tempfile.mkdtemp(prefix="shopframe-export-")
    path = X.write_product_export(rows, folder, dt.date(2026, 1, 5))
    assert path.endswith("products_05-01-2026")
    back = spark.read.options(**X.CSV_OPTIONS).schema(rows.schema).csv(path)
    back = back.select([F.coalesce(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c)
                        for c, t in rows.dtypes])
    fixed = rows.select([F.coalesce(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c)
                         for c, t in rows.dtypes])
    assert back.exceptAll(fixed).count() == 0 and fixed.exceptAll(back).count() == 0


def test_reply_import_fails_on_empty_folder(spark):
    folder = tempfile.mkdtemp(prefix="shopframe-rules-")
    with open(os.path.join(folder, "rules.csv"), "w", encoding="utf-8") as fh:
        fh.write("chatbot_replies,keyword,reply\n")
    with pytest.raises(ValueError):
        X.import_reply_rules(spark, folder)


def test_reply_import_prefers_the_first_keyword_column(spark):
    folder = tempfile.mkdtemp(prefix="shopframe-rules-")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write('chatbot_replies,keyword,reply\n"phí ship",,"20k"\n,"size ","Bảng size"\n" ",giá,"Xem trang"\n')
    got = [tuple(r) for r in X.import_reply_rules(spark, folder).collect()]
    assert got == [(1, "phí ship", "20k"), (2, "size ", "Bảng size"), (3, "giá", "Xem trang")]


def test_fact_rerun_replaces_only_its_days(spark, sf001):
    table = os.path.join(tempfile.mkdtemp(prefix="shopframe-facts-"), "facts")
    full = tables.refresh_daily_sales_facts(spark, sf001, table)
    before = {r.day: tuple(r) for r in full.collect()}
    again = tables.refresh_daily_sales_facts(spark, sf001, table, "2025-03-10", "2025-03-13")
    after = {r.day: tuple(r) for r in again.collect()}
    assert after == before
    t = Tables(spark, sf001)
    partial = R.daily_sales_facts(t.shop_orders, t.order_lines, "2025-03-10", "2025-03-13").collect()
    assert {r.day for r in partial} <= {dt.date(2025, 3, d) for d in (10, 11, 12)}


def test_intent_model_held_out_accuracy(spark, sf01):
    report = intents.train_intents(spark, sf01).collect()
    support = sum(r.support for r in report)
    correct = sum(r.correct for r in report)
    assert support >= 400 and correct / support >= 0.9


def test_exact_token_keys_decide_first(spark):
    rows = [(1, "Doanh thu hôm nay?", "report.revenue.today", None),
            (2, "hôm nay doanh thu", "report.orders.today", None),
            (3, "HOM NAY DOANH THU!!", "report.revenue.today", None),
            (5, "doanh thu hom nay", "smalltalk.greet", None),
            (6, "xin chao shop", "smalltalk.greet", None),
            (7, "chào shop", "smalltalk.greet", None)]
    ex = spark.createDataFrame(rows, "example_id long, text string, intent string, answer string")
    model = N.train(ex.filter(N.is_training(F.col("example_id"))))
    got = {r.example_id: (r.intent, r.via) for r in N.classify(ex, model).collect()}
    # Three training texts share the key 'doanh hom nay thu'; two say revenue.today.
    assert got[5] == ("report.revenue.today", "exact")
    assert got[6][1] == "exact"


def test_intent_model_learns_in_steps(spark, sf01):
    report = intents.extend_intent_model(spark, sf01).collect()
    by_step = {s: [r for r in report if r.step == s] for s in (1, 2, 3, 4)}
    learned = [sum(r.examples for r in by_step[s]) for s in by_step]
    assert learned == sorted(learned) and learned[0] > 0
    assert sum(r.correct for r in by_step[4]) >= 0.9 * sum(r.support for r in by_step[4])
    whole = {r.intent: (r.support, r.correct) for r in intents.train_intents(spark, sf01).collect()}
    assert {r.intent: (r.support, r.correct) for r in by_step[4]} == whole


def test_words_and_intents_of_an_addition_are_known_from_then_on(spark, tmp_path):
    first = spark.createDataFrame([("doanh thu hôm nay", "revenue"), ("doanh thu tháng", "revenue"), ("Chào shop", "greet")],
                                  "text string, intent string")
    path = str(tmp_path / "model")
    N.save_model(N.train(first), path)
    asked = spark.createDataFrame([(1, "tạm biệt nhé"), (2, "DOANH THU tuan"), (3, ""), (4, None)], "example_id long, text string")
    answer = lambda: {r.example_id: r.predicted for r in N.predict(N.load_model(spark, path), asked).collect() if r.example_id < 3}
    assert answer()[2] == "revenue"
    N.add_to_model(spark.createDataFrame([("tạm biệt", "bye"), ("tạm biệt shop", "bye")], first.schema), path, 1)
    assert answer() == {1: "bye", 2: "revenue"}
    assert N.predict(N.train(first.limit(0)), asked).filter("predicted <> 'None'").count() == 0


def test_answers_refer_to_the_lists_of_their_run(spark, sf001):
    answers = intents.answer_questions(spark, sf001, run_id="with-lists")
    lists = spark.read.parquet(f"{run_folder(spark, 'intents', 'with-lists')}/lists")
    sizes = {r.intent: r["count"] for r in lists.groupBy("intent").count().collect()}
    low = answers.filter("intent = 'report.lowStock'").select("answer").distinct().collect()
    assert len(low) == 1 and low[0].answer.startswith(f"{sizes['report.lowStock']} ")
    assert answers.count() == Tables(spark, sf001).intent_examples.count()
    assert answers.filter("answer is null").count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_bounds_reach_the_parquet_scan(spark, sf001):
    plan = _plan(reports.revenue_by_period(spark, sf001, "day", "2025-01-01", "2025-02-01"))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(reports.order_status_counts(spark, sf001))
    assert "ReadSchema: struct<status:string>" in plan


@pytest.mark.parametrize("job", [catalog.related_products, reports.best_sellers, reports.low_stock,
                                 catalog.order_history, reports.category_revenue_by_channel])
def test_no_cartesian_products_or_python_in_relational_jobs(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_checkout_writes_its_outputs_and_resumes(spark, sf001):
    from shopframe.plans import changes
    from shopframe.plans.outputs import is_complete, run_folder

    first = {tuple(r) for r in changes.checkout_orders(spark, sf001, run_id="resume-check").collect()}
    out = run_folder(spark, "checkout_orders", "resume-check")
    for step in ("customers", "decisions", "accepted_orders", "accepted_lines", "rejected_orders",
                 "closing_stock", "notifications", "outcomes"):
        assert is_complete(spark, f"{out}/{step}"), step
    again = {tuple(r) for r in changes.checkout_orders(spark, sf001, run_id="resume-check").collect()}
    assert again == first
    closing = spark.read.parquet(f"{out}/closing_stock")
    assert closing.filter("closing_stock < 0").count() == 0


def test_closing_payroll_again_replaces_salary_rows(spark, sf001):
    from shopframe.operators import workforce as H
    from shopframe.plans.tables import close_payroll

    attendance = H.attendance_from_punches(Tables(spark, sf001).punches)
    salaries = os.path.join(tempfile.mkdtemp(prefix="shopframe-salaries-"), "salaries")
    june = spark.createDataFrame([(2025, 6)], "year int, month int")
    first = close_payroll(spark, attendance, salaries)
    again = close_payroll(spark, attendance, salaries, june)
    keys = ["user_id", "year", "month"]
    assert again.count() == first.count() == first.select(*keys).distinct().count()
    assert again.exceptAll(first).count() == 0


def test_fact_rerun_picks_up_changed_days_only(spark, sf001):
    table = os.path.join(tempfile.mkdtemp(prefix="shopframe-facts-"), "facts")
    before = {r.day: tuple(r) for r in tables.refresh_daily_sales_facts(spark, sf001, table).collect()}
    changed = tempfile.mkdtemp(prefix="shopframe-base-")
    gone = dt.date(2025, 3, 11)
    orders = read_table(spark, sf001, "shop_orders")
    orders.filter(F.to_date("created_at") != F.lit(gone)).write.parquet(f"{changed}/shop_orders.parquet")
    read_table(spark, sf001, "order_lines").write.parquet(f"{changed}/order_lines.parquet")
    after = {r.day: tuple(r) for r in
             tables.refresh_daily_sales_facts(spark, changed, table, "2025-03-10", "2025-03-13").collect()}
    assert gone in before and gone not in after
    assert {d: v for d, v in before.items() if d != gone} == after


def test_ingest_rerun_replaces_outputs(spark, sf001):
    out = tempfile.mkdtemp(prefix="shopframe-ingest-")
    first = {r.table_name: tuple(r) for r in conform.ingest_shop_tables(spark, sf001, out, ("punches", "reviews"))
             .collect()}
    again = {r.table_name: tuple(r) for r in conform.ingest_shop_tables(spark, sf001, out, ("punches", "reviews"))
             .collect()}
    assert first == again
    assert spark.read.parquet(f"{out}/conformed/punches").count() == first["punches"][2]


def test_conformed_orders_meet_their_lines_without_a_shuffle(spark, sf001):
    out = tempfile.mkdtemp(prefix="shopframe-ingest-")
    conform.ingest_shop_tables(spark, sf001, out, ("shop_orders", "order_lines"))
    spark.sql(f"DROP TABLE {conform._bucketed_name(f'{out}/conformed/order_lines', 'order_lines')}")  # as in a new session
    orders, lines = (conform.conformed_table(spark, out, name) for name in ("shop_orders", "order_lines"))
    joined = orders.hint("merge").join(lines, orders["id"] == lines["order_id"])
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    plain = spark.read.parquet(f"{out}/conformed/shop_orders").select("id").join(
        spark.read.parquet(f"{out}/conformed/order_lines").select(F.col("order_id").alias("id")), "id")
    assert joined.count() == plain.count() > 0


def test_copies_are_counted_in_the_source(spark, sf001):
    punches = read_table(spark, sf001, "punches")
    assert conform._resent_rows(punches, "punches") == punches.count() - punches.select("punch_id").distinct().count() > 0
