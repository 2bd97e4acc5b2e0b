"""Intent classification of the shop assistant's questions.

Questions are folded (lower-case, no accents, ``đ`` read as ``d``) and split
into word tokens.  Classification has two stages:

1. exact: a question whose *set* of tokens equals that of some training
   example takes the most frequent label of those examples (ties to the
   smallest label) -- an equi-join on the sorted token key;
2. model: otherwise naive Bayes over the question's words decides, and answers
   ``None`` when its top probability is below 0.5.

The whole model is a table of counts: how many examples each intent has, and how many of them hold a
word or a set of words.  New examples are counted on their own and stored beside the
counts there are, so words and intents first seen in an addition are known from then on
and earlier examples are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.text import fold, format_vnd
from shopframe.operators import reports as R
from shopframe.operators.common import global_rank

THRESHOLD = 0.5
SMOOTHING = 0.1
NO_INTENT = "None"
TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def question_text(c) -> F.Column:
    """Folded question text: lower-case, accents removed, ``đ`` as ``d``, trimmed."""
    return F.trim(F.translate(fold(c), "đ", "d"))


def token_key(c) -> F.Column:
    """Sorted distinct word tokens of the folded text, joined by spaces."""
    tokens = F.filter(F.split(question_text(c), TOKEN_SPLIT), lambda t: t != "")
    return F.array_join(F.array_sort(F.array_distinct(tokens)), " ")


def is_training(example_id) -> F.Column:
    """Rows whose id is not divisible by 5 train; the others are held out."""
    return (example_id % 5) != 0


def train(examples: DataFrame) -> DataFrame:
    """Counts of (text, intent) rows: ``kind`` (example, word or question), ``term``, ``intent``, ``n``."""
    keyed = examples.select("intent", token_key("text").alias("key"))
    terms = F.concat(F.array(F.struct(F.lit("example").alias("kind"), F.lit("").alias("term")),
                             F.struct(F.lit("question").alias("kind"), F.col("key").alias("term"))),
                     F.transform(F.filter(F.split("key", " "), lambda w: w != ""),
                                 lambda w: F.struct(F.lit("word").alias("kind"), w.alias("term"))))
    return (keyed.select("intent", F.explode(terms).alias("t")).groupBy("t.kind", "t.term", "intent")
            .agg(F.count(F.lit(1)).alias("n")))


def save_model(counts: DataFrame, path: str) -> None:
    """Replace the model saved under ``path``."""
    counts.withColumn("addition", F.lit(0)).write.partitionBy("addition").mode("overwrite").parquet(path)


def add_to_model(examples: DataFrame, path: str, addition: int) -> None:
    """Teach the saved model new examples; a repeated ``addition`` (1, 2, ...) replaces itself."""
    train(examples).write.mode("overwrite").parquet(f"{path}/addition={addition}")


def load_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).groupBy("kind", "term", "intent").agg(F.sum("n").alias("n"))


def predict(model: DataFrame, questions: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Adds ``predicted`` (intent or 'None') and ``confidence`` to rows with a ``text`` column.

    Each distinct set of words is scored once.
    """
    words = model.filter("kind = 'word'").select(F.col("term").alias("word"), "intent", "n")
    size = words.agg(F.count_distinct("word").alias("size"))
    totals = words.groupBy("intent").agg(F.sum("n").alias("total"))
    smoothed = F.coalesce("total", F.lit(0)) + F.col("size") * SMOOTHING
    # One entry per intent: what a question without known words scores, and what each known word of other intents costs.
    intents = (model.filter("kind = 'example'").join(totals, "intent", "left").join(F.broadcast(size))
               .agg(F.array_sort(F.collect_list(F.struct(
                   "intent", F.log(F.col("n")).alias("start"), F.log(SMOOTHING / smoothed).alias("unseen")))).alias("intents")))
    by_word = words.groupBy("word").agg(F.collect_list(F.struct(
        "intent", F.log(1 + F.col("n") / SMOOTHING).alias("gain"))).alias("gains"))
    keyed = questions.withColumn("_key", token_key("text"))
    keys = keyed.select("_key").distinct()
    known = keys.select("_key", F.explode(F.split("_key", " ")).alias("word")).join(by_word, "word")
    n_known = known.groupBy("_key").agg(F.count(F.lit(1)).alias("n_known"))
    gains = (known.select("_key", F.inline("gains")).groupBy("_key", "intent").agg(F.sum("gain").alias("gain"))
             .groupBy("_key").agg(F.map_from_entries(F.collect_list(F.struct("intent", "gain"))).alias("gains")))
    score = F.transform("intents", lambda i: F.struct(
        (i["start"] + F.coalesce("n_known", F.lit(0)) * i["unseen"]
         + F.coalesce(F.try_element_at("gains", i["intent"]), F.lit(0.0))).alias("score"), i["intent"].alias("intent")))
    scored = (keys.join(n_known, "_key", "left").join(gains, "_key", "left").join(F.broadcast(intents))
              .select("_key", score.alias("scores")).withColumn("best", F.array_max("scores")))
    shares = F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s["score"] - F.col("best.score")))
    decided = scored.select("_key", F.coalesce(F.try_divide(F.lit(1.0), shares), F.lit(0.0)).alias("confidence"), F.col("best.intent").alias("_best"))
    return (keyed.join(decided, "_key")
            .withColumn("predicted", F.when(F.col("confidence") >= threshold, F.col("_best")).otherwise(F.lit(NO_INTENT)))
            .drop("_key", "_best"))


def exact_labels(model: DataFrame) -> DataFrame:
    """Token key -> most frequent training label (ties to the smallest label)."""
    return model.filter("kind = 'question'").groupBy(F.col("term").alias("key")).agg(
        F.min_by("intent", F.struct(-F.col("n"), F.col("intent"))).alias("exact_intent"))


def classify(questions: DataFrame, model: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Label every question (``example_id``, ``text``): exact match first, then the model."""
    joined = questions.withColumn("key", token_key("text")).join(exact_labels(model), "key", "left")
    scored = predict(model, joined, threshold)
    via = (F.when(F.col("exact_intent").isNotNull(), "exact")
           .when(F.col("predicted") != NO_INTENT, "model").otherwise("none"))
    return scored.select("example_id", F.coalesce("exact_intent", "predicted").alias("intent"),
                         via.alias("via"))


def held_out_report(examples: DataFrame, model: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per intent among held-out rows: support and correct predictions."""
    held = examples.filter(~is_training(F.col("example_id")))
    scored = predict(model, held, threshold)
    return scored.groupBy("intent").agg(
        F.count(F.lit(1)).alias("support"),
        F.count_if(F.col("predicted") == F.col("intent")).alias("correct"))


def addition_report(examples: DataFrame, model: DataFrame, step: int) -> DataFrame:
    """The held-out report after one addition, with the examples of each intent learned so far."""
    learned = model.filter("kind = 'example'").select("intent", F.col("n").alias("examples"))
    return held_out_report(examples, model).join(learned, "intent", "left").select(
        F.lit(step).alias("step"), "intent", F.coalesce("examples", F.lit(0)).alias("examples"), "support", "correct")


# Assistant replies.  Report intents are answered from the report jobs; the
# small-talk ones from the answer stored with the training examples, or a
# default; anything else gets the help text.
HELP_TEXT = ("Câu này nằm ngoài những gì trợ lý tra cứu được. Trợ lý trả lời về doanh thu và số đơn theo ngày, "
             "tuần, tháng, mặt hàng được mua nhiều, mặt hàng cần nhập thêm và tài khoản mới mở.")
SMALLTALK_DEFAULTS = {
    "smalltalk.greet": "Trợ lý cửa hàng đây, anh chị cần xem số liệu nào?",
    "smalltalk.thanks": "Cần thêm số liệu, anh chị cứ nhắn tiếp.",
    "smalltalk.bye": "Chúc anh chị một ngày buôn bán thuận lợi.",
}


# What is said of an empty list, and after the number of entries of another one.
LIST_ANSWERS = {
    "report.lowStock": ["Mọi mặt hàng đều đủ tồn kho.", "mặt hàng cần nhập thêm, xem danh sách kèm theo."],
    "report.newCustomers": ["Bảy ngày qua chưa ai mở tài khoản.", "người mở tài khoản trong bảy ngày qua, xem danh sách kèm theo."],
}


def answer_lists(products: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """The lists that answers refer to, which may be long: ``intent``, ``position`` and ``line``."""
    low = R.low_stock(products, 30).select(
        F.lit("report.lowStock").alias("intent"), F.col("rank").cast("long").alias("position"),
        F.concat(F.col("name"), F.lit(" (tồn "), F.col("stock").cast("string"), F.lit(")")).alias("line"))
    fresh = global_rank(R.new_customers(customers, as_of, 7), [F.col("created_at").desc(), F.col("id").desc()]).select(
        F.lit("report.newCustomers").alias("intent"), F.col("rank").cast("long").alias("position"),
        F.concat(F.col("full_name"), F.lit(" <"), F.col("email"), F.lit(">")).alias("line"))
    return low.unionByName(fresh)


def intent_answers(examples: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame,
                   lists: DataFrame, as_of=None) -> DataFrame:
    """One answer row per intent (a table with a handful of rows); ``lists`` comes from :func:`answer_lists`."""
    m = R.current_period_metrics(orders, as_of)

    def pair(intent, text):
        return F.struct(F.lit(intent).alias("intent"), text.alias("answer"))

    metrics = m.select(F.explode(F.array(
        pair("report.revenue.today",
             F.concat(F.lit("Từ đầu ngày, cửa hàng bán được "), format_vnd("revenue_today"), F.lit(" đồng."))),
        pair("report.revenue.month",
             F.concat(F.lit("Từ đầu tháng, cửa hàng bán được "), format_vnd("revenue_month"), F.lit(" đồng."))),
        pair("report.orders.today",
             F.concat(F.lit("Đơn nhận từ đầu ngày: "), F.col("orders_today").cast("string"))),
        pair("report.orders.week",
             F.concat(F.lit("Đơn nhận từ thứ Hai: "), F.col("orders_week").cast("string"))),
    )).alias("a")).select("a.*")
    top = R.best_sellers(lines, products, 5).agg(F.array_join(F.array_sort(F.collect_list(F.struct(
        "rank", F.concat(F.lit("#"), F.col("rank").cast("string"), F.lit(" "), F.col("name"), F.lit(" (đã bán "),
                         F.col("units").cast("string"), F.lit(")")).alias("t"))))
        .getField("t"), "\n").alias("t"))
    top = top.select(F.lit("report.topProducts").alias("intent"),
                     F.when(F.col("t") == "", "Chưa ghi nhận đơn nào có hàng.")
                     .otherwise(F.concat(F.lit("Khách mua nhiều nhất:\n"), F.col("t"))).alias("answer"))
    counted = lists.groupBy("intent").agg(F.count(F.lit(1)).alias("n"))
    n = F.coalesce("n", F.lit(0))
    listed = examples.sparkSession.createDataFrame(list(LIST_ANSWERS.items()), "intent string, texts array<string>")
    listed = listed.join(counted, "intent", "left").select("intent", F.when(n == 0, F.col("texts")[0]).otherwise(
        F.concat(n.cast("string"), F.lit(" "), F.col("texts")[1])).alias("answer"))
    stored = (examples.filter(F.col("answer").isNotNull() & (F.trim("answer") != ""))
              .groupBy("intent", "answer").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("intent").agg(F.max_by("answer", F.struct("n", F.col("answer"))).alias("answer")))
    defaults = examples.sparkSession.createDataFrame(list(SMALLTALK_DEFAULTS.items()), "intent string, d string")
    talk = defaults.join(stored, "intent", "left").select(
        "intent", F.coalesce("answer", "d").alias("answer"))
    return metrics.unionByName(top).unionByName(listed).unionByName(talk)


def answer_questions(classified: DataFrame, answers: DataFrame) -> DataFrame:
    """Attach to each classified question its intent's answer, or the help text."""
    # One row per intent: a broadcast whose size is the number of intents.
    return (classified.join(F.broadcast(answers), "intent", "left")
            .select("example_id", "intent", "via",
                    F.coalesce("answer", F.lit(HELP_TEXT)).alias("answer")))
