"""Entry points for the assistant's intent model.

The model belongs to a run: jobs called with the same ``run_id`` share the one that
the first of them trained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators import intents as N
from shopframe.plans.outputs import is_complete, materialize, run_folder
from shopframe.sources.tables import Tables

ADDITIONS = 4


def saved_model(spark: SparkSession, examples: DataFrame, out: str, retrain: bool = False) -> DataFrame:
    """The model under ``out``, trained on the training split if there is none yet."""
    path = f"{out}/model"
    if retrain or not is_complete(spark, path):
        N.save_model(N.train(examples.filter(N.is_training(F.col("example_id")))), path)
    return N.load_model(spark, path)


def train_intents(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Train the model, replacing the run's earlier one, and report how it does on held-out questions."""
    examples = Tables(spark, base).intent_examples
    return N.held_out_report(examples, saved_model(spark, examples, run_folder(spark, "intents", run_id), retrain=True))


def extend_intent_model(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Train on one quarter of the training split, add the others to the saved model, and report after each step."""
    examples = Tables(spark, base).intent_examples
    path = f"{run_folder(spark, 'extend_intent_model', run_id)}/model"
    reports = []
    for step in range(1, ADDITIONS + 1):
        new = examples.filter(F.pmod("example_id", F.lit(ADDITIONS + 1)) == step)
        if step == 1:
            N.save_model(N.train(new), path)
        else:
            N.add_to_model(new, path, step)
        reports.append(materialize(N.addition_report(examples, N.load_model(spark, path), step), f"{path}_report/step={step}"))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


def classify_intents(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    examples = Tables(spark, base).intent_examples
    out = run_folder(spark, "intents", run_id)
    result = N.classify(examples.select("example_id", "text"), saved_model(spark, examples, out))
    return materialize(result, f"{out}/labels")


def answer_questions(spark: SparkSession, base: str, as_of=None, run_id: str | None = None) -> DataFrame:
    """Answer every question; lists that answers refer to are written once, as table ``lists`` of the run."""
    t = Tables(spark, base)
    out = run_folder(spark, "intents", run_id)
    labels = classify_intents(spark, base, run_id=out.rsplit("/", 1)[-1])
    lists = materialize(N.answer_lists(t.products, t.customers, as_of), f"{out}/lists")
    answers = N.intent_answers(t.intent_examples, t.shop_orders, t.order_lines, t.products, lists, as_of)
    return materialize(N.answer_questions(labels, answers), f"{out}/answers")
