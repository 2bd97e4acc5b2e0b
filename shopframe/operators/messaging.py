"""Shop chat: contacts, threads, unread digests, keyword rules and bot replies.

Parties are strings -- a customer id as text, ``admin`` (in several
spellings) or ``bot`` -- and compare after trimming and lower-casing.

A rule fires when its folded keyword occurs in the folded message; one pass over a
message finds all keywords in it.  Product mentions are different: the catalog grows with the
data, so the product side is blocked on character n-grams -- each product
name is indexed under its rarest n-gram, every message is exploded into its
n-grams, and only the equi-joined candidates are verified with a substring
test.  A name contained in a message contains all of its n-grams, so the
blocking is exact and never pairs every message with every product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions.sqltext import fold_sql, norm_sql
from shopframe.functions.text import contains_literal, fold, norm, party_id
from shopframe.operators.common import rank_within
from shopframe.operators.keywords import best_keyword

ADMIN, BOT = "admin", "bot"
FALLBACK_REPLY = "Xin lỗi, tôi chưa hiểu câu hỏi của bạn!"
GRAM = 5


def chat_contacts(messages: DataFrame, customers: DataFrame) -> DataFrame:
    """Registered customers who exchanged at least one message with admin."""
    s, r = norm("sender"), norm("receiver")
    other = (messages.filter((s == ADMIN) | (r == ADMIN))
             .select(F.when(s == ADMIN, party_id("receiver")).otherwise(party_id("sender")).alias("id"))
             .filter(F.col("id").isNotNull()).distinct())
    return customers.join(other, "id", "left_semi").select("id", "full_name", "email")


def thread_of(messages: DataFrame) -> DataFrame:
    """Messages with the customer thread they belong to (admin/bot <-> user)."""
    s, r = norm("sender"), norm("receiver")
    staff = s.isin(ADMIN, BOT)
    user = (F.when(staff & r.isNotNull() & ~r.isin(ADMIN, BOT), r)
            .when((r == ADMIN) & ~staff, s))
    return messages.withColumn("thread_user", user).filter(F.col("thread_user").isNotNull())


def conversation_threads(messages: DataFrame, user_ids: list[str] | None = None) -> DataFrame:
    """Each customer's thread with admin and bot, oldest first, numbered from 1."""
    t = thread_of(messages)
    if user_ids is not None:
        t = t.filter(F.col("thread_user").isin(*[str(u).strip().lower() for u in user_ids]))
    ranked = rank_within(t, ["thread_user"], [F.col("created_at").asc_nulls_last(), F.col("id").asc()],
                         F.to_date("created_at"), bucket_desc=False, rank_col="seq")
    return ranked.select("thread_user", "seq", F.col("id").alias("message_id"), "sender",
                         "receiver", "content", "created_at")


def message_delivery(messages: DataFrame, requests: DataFrame) -> DataFrame:
    """Whether each message's receiver was online to get it live, and otherwise when they next connected.

    A connection lasts from its registration to the next disconnect of its socket.
    A receiver is online at a time if any connection opened by then closes later, so
    the latest closing time so far tells.  Parties are split by hour, each hour
    carrying over what the others hold, so that a busy party fills many tasks.
    """
    log = requests.filter(F.col("kind").isin("register", "disconnect") & F.col("socket_id").isNotNull()
                          & F.col("requested_at").isNotNull())
    later = Window.partitionBy("socket_id").orderBy(F.desc("requested_at"), F.desc("id")).rowsBetween(
        Window.unboundedPreceding, -1)
    closes = F.min(F.when(F.col("kind") == "disconnect", F.col("requested_at"))).over(later)
    never = F.lit("9999-12-31").cast("timestamp_ntz")
    opened = log.withColumn("closes", F.coalesce(closes, never)).filter("kind = 'register'").select(
        norm("party").alias("party"), F.col("requested_at").alias("at"), F.col("requested_at").alias("opened"), "closes")
    sent = messages.filter(F.col("created_at").isNotNull() & (norm("receiver") != BOT)).select(
        norm("receiver").alias("party"), F.col("created_at").alias("at"), F.col("id").alias("message_id"),
        F.lit(True).alias("is_message"))
    events = opened.unionByName(sent, allowMissingColumns=True).filter("party <> ''").withColumn(
        "slot", F.struct(F.to_date("at").alias("day"), F.hour("at").alias("hour")))

    within = Window.partitionBy("party", "slot")
    events = events.withColumn("last_close", F.max("closes").over(within.orderBy("at"))).withColumn(
        "next_open", F.min("opened").over(within.orderBy(F.desc("at"))))
    slots = events.groupBy("party", "slot").agg(F.max("closes").alias("closes"), F.min("opened").alias("opened"))
    others = Window.partitionBy("party").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select("party", "slot", F.max("closes").over(others.orderBy("slot")).alias("earlier_close"),
                         F.min("opened").over(others.orderBy(F.desc("slot"))).alias("later_open"))
    live = F.coalesce(F.greatest("last_close", "earlier_close") > F.col("at"), F.lit(False))
    return events.filter("is_message").join(slots, ["party", "slot"]).select(
        "message_id", live.alias("live"),
        F.when(live, F.col("at")).otherwise(F.coalesce("next_open", "later_open")).alias("delivered_at"))


def unread_digest(messages: DataFrame, receiver: str | None = ADMIN) -> DataFrame:
    """Per receiver: unread count and the latest unread sender and text."""
    m = messages.filter(F.col("is_read") == F.lit(False)).withColumn("_to", norm("receiver"))
    if receiver is not None:
        m = m.filter(F.col("_to") == receiver.strip().lower())
    latest = F.max_by(F.struct("sender", "content"), F.struct("created_at", "id"))
    return (m.groupBy(F.col("_to").alias("receiver"))
            .agg(F.count(F.lit(1)).alias("unread"), latest.alias("_l"))
            .select("receiver", "unread", F.col("_l.sender").alias("last_sender"),
                    F.col("_l.content").alias("last_content")))


def customer_questions(messages: DataFrame) -> DataFrame:
    """Messages from a customer to admin (the ones the bot may answer)."""
    return messages.filter((norm("receiver") == ADMIN) & ~norm("sender").isin(ADMIN, BOT))


def match_reply_rules(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Winning rule per message: longest keyword in UTF-8 bytes, then lower id."""
    order = Window.orderBy(F.octet_length("keyword").desc(), "id")
    # The shop's rules are short and few beside its messages; numbering them takes one task.
    ranked = rules.filter(F.col("keyword").isNotNull()).select(
        F.row_number().over(order).cast("long").alias("place"), F.col("id").alias("rule_id"), "reply", fold("keyword").alias("keyword"))
    texts = messages.select(F.col("id").alias("key"), fold("content").alias("text"))
    found = best_keyword(texts, ranked).select(F.col("key").alias("message_id"), F.col("found").alias("place"))
    return found.join(ranked, "place").select("message_id", "rule_id", "reply")


def _grams(text, k: int):
    """All length-``k`` substrings of ``text`` as an array (empty when shorter)."""
    n = F.greatest(F.length(text) - F.lit(k) + 1, F.lit(0))
    return F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                       lambda i: F.when(n > 0, F.substring(text, i, k)))


def mentioned_products(messages: DataFrame, products: DataFrame, k: int = GRAM) -> DataFrame:
    """Lowest-id active product whose folded name occurs in each message.

    Names of at least ``k`` characters are found through their rarest
    ``k``-gram; shorter names are matched through their full text as the
    gram, exploding messages into grams of those few short lengths.
    """
    active = products.filter(norm("status") == "active").groupBy(fold("name").alias("_name")).agg(
        F.min("id").alias("product_id"))  # of namesakes only the lowest id can win
    active = active.withColumn("_len", F.length("_name"))
    # Empty names occur in every message; only the lowest id among them can win.
    empty = active.filter(F.col("_len") == 0).agg(F.min("product_id").alias("product_id"))
    named = active.filter(F.col("_len") > 0).withColumn(
        "_g", F.explode(F.array_distinct(
            F.when(F.col("_len") >= k, _grams(F.col("_name"), k)).otherwise(F.array("_name")))))
    freq = named.groupBy("_g").agg(F.count(F.lit(1)).alias("_df"))
    keyed = (named.join(freq, "_g")
             .groupBy("product_id", "_name")
             .agg(F.min_by("_g", F.struct("_df", "_g")).alias("_g")))
    lengths = sorted({k} | {int(r[0]) for r in active.filter(F.col("_len").between(1, k - 1))
                            .select("_len").distinct().collect()})
    m = messages.select(F.col("id").alias("message_id"), fold("content").alias("_text"))
    # Only ids travel with the grams; a candidate meets the text again afterwards.
    msg_grams = m.select("message_id", F.explode(F.array_distinct(F.flatten(F.array(
        *[F.coalesce(_grams(F.col("_text"), n), F.array()) for n in lengths])))).alias("_g"))
    # Exploded rows are not reflected in size estimates; keep the planner from
    # broadcasting the message grams and build the hash table on the catalog side.
    cands = (msg_grams.join(keyed.hint("shuffle_hash"), "_g").join(m, "message_id")
             .filter(contains_literal(F.col("_text"), F.col("_name"))))
    best = cands.groupBy("message_id").agg(F.min("product_id").alias("product_id"))
    if empty is not None:
        with_empty = m.select("message_id", empty.select("product_id").scalar().alias("_e"))
        best = (with_empty.join(best, "message_id", "left")
                .select("message_id", F.least("product_id", "_e").alias("product_id"))
                .filter(F.col("product_id").isNotNull()))
    return best


def auto_reply(messages: DataFrame, rules: DataFrame, products: DataFrame) -> DataFrame:
    """Bot answer per customer message: keyword rule, else mentioned product, else apology.

    The rule winners are joined to the questions once; both the unmatched
    questions and the final answer derive from that same join, so Spark
    reuses its shuffle instead of matching the rules twice.
    """
    q = customer_questions(messages)
    ruled = match_reply_rules(q, rules)
    with_rule = q.select(F.col("id").alias("message_id"), "content").join(ruled, "message_id", "left")
    unmatched = with_rule.filter(F.col("rule_id").isNull()).select(F.col("message_id").alias("id"), "content")
    prod = mentioned_products(unmatched, products)
    info = products.select(F.col("id").alias("product_id"), "name", "slug", "image")
    prod = prod.join(info, "product_id").select(
        "message_id", "product_id",
        F.concat(F.lit("Bạn có thể tham khảo sản phẩm "), F.col("name"), F.lit(": /products/"),
                 F.coalesce(F.col("slug"), F.lit("")), F.lit(" (ảnh: "),
                 F.coalesce(F.col("image"), F.lit("")), F.lit(")")).alias("p_reply"))
    out = with_rule.join(prod, "message_id", "left")
    source = (F.when(F.col("rule_id").isNotNull(), "rule")
              .when(F.col("product_id").isNotNull(), "product").otherwise("fallback"))
    return out.select(
        "message_id", source.alias("source"), "rule_id",
        F.when(F.col("rule_id").isNull(), F.col("product_id")).alias("product_id"),
        F.when(F.col("rule_id").isNotNull(), F.col("reply"))
        .when(F.col("product_id").isNotNull(), F.col("p_reply"))
        .otherwise(F.lit(FALLBACK_REPLY)).alias("reply"))


# Topic tags for suggested reply lines, tested on the lower-cased prompt in
# this order; the first hit wins.
PROMPT_TAGS = [("giá", "giá"), ("ship", "ship"), ("đổi", "đổi trả"), ("bảo hành", "bảo hành")]
DEFAULT_TAG = "chung"
DEFAULT_PROMPT = "gợi ý trả lời về phí ship"


def prompt_tag(prompt: str) -> str:
    p = prompt.lower()
    for needle, tag in PROMPT_TAGS:
        if needle in p:
            return tag
    return DEFAULT_TAG


def rules_from_text(texts: DataFrame, prompt: str = DEFAULT_PROMPT) -> DataFrame:
    """Split texts (``source_id``, ``text``) into cleaned lines tagged by the prompt's topic."""
    # Trimming removes any Unicode white space, so Windows line ends leave no '\r'.
    pieces = F.transform(F.split(F.col("text"), "\n"),
                         lambda x: F.regexp_replace(F.regexp_replace(x, r"(?U)^[-–•🔹]*\s*", ""),
                                                    r"(?U)^\s+|\s+$", ""))
    kept = F.filter(pieces, lambda x: x != "")
    return (texts.select("source_id", F.posexplode(kept).alias("pos", "line"))
            .select("source_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line",
                    F.lit(prompt_tag(prompt)).alias("tag")))


def admin_texts(messages: DataFrame) -> DataFrame:
    """Texts written by admin, standing in for supplied reply drafts."""
    return messages.filter(norm("sender") == ADMIN).select(
        F.col("id").alias("source_id"), F.col("content").alias("text"))


def mark_messages_read(messages: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply 'admin reads u at t' actions (``user``, ``at``) to every message.

    An action marks u's messages to admin created at or before it, so a
    message is read when it is no later than u's latest action: one
    aggregate per user and one join, not a pairing of actions with messages.
    """
    latest = actions.groupBy("user").agg(F.max("at").alias("_last"))
    m = messages.withColumn("_from", norm("sender")).withColumn("_to", norm("receiver"))
    m = m.join(latest, m["_from"] == latest["user"], "left")
    marked = (m["_to"] == ADMIN) & (m["created_at"] <= m["_last"])
    return m.select("id", F.when(F.coalesce(marked, F.lit(False)), F.lit(True))
                    .otherwise(F.col("is_read")).alias("is_read"))


def admin_read_actions(messages: DataFrame) -> DataFrame:
    """Every admin message to a user stands in for 'admin read u' at its time."""
    return (messages.filter(norm("sender") == ADMIN)
            .select(norm("receiver").alias("user"), F.col("created_at").alias("at")))


# Reference SQL (DuckDB).

CHAT_CONTACTS_SQL = f"""
WITH o AS (
  SELECT try_cast(trim(CASE WHEN {norm_sql('sender')} = 'admin' THEN receiver ELSE sender END) AS BIGINT) AS id
  FROM chat_messages WHERE {norm_sql('sender')} = 'admin' OR {norm_sql('receiver')} = 'admin')
SELECT id, full_name, email FROM customers WHERE id IN (SELECT id FROM o)
"""

CONVERSATION_THREADS_SQL = f"""
WITH t AS (
  SELECT *, CASE
    WHEN {norm_sql('sender')} IN ('admin','bot') AND {norm_sql('receiver')} NOT IN ('admin','bot')
      THEN {norm_sql('receiver')}
    WHEN {norm_sql('receiver')} = 'admin' AND {norm_sql('sender')} NOT IN ('admin','bot')
      THEN {norm_sql('sender')} END AS thread_user
  FROM chat_messages)
SELECT thread_user, row_number() OVER (PARTITION BY thread_user ORDER BY created_at NULLS LAST, id) AS seq,
       id AS message_id, sender, receiver, content, created_at
FROM t WHERE thread_user IS NOT NULL
"""

UNREAD_DIGEST_SQL = f"""
SELECT {norm_sql('receiver')} AS receiver, count(*) AS unread,
       arg_max_null(sender, (created_at, id)) AS last_sender,
       arg_max_null(content, (created_at, id)) AS last_content
FROM chat_messages WHERE is_read = false AND {norm_sql('receiver')} = 'admin' GROUP BY 1
"""

MATCH_REPLY_RULES_SQL = f"""
WITH m AS (
  SELECT id, {fold_sql('content')} AS t FROM chat_messages
  WHERE {norm_sql('receiver')} = 'admin' AND {norm_sql('sender')} NOT IN ('admin','bot')),
h AS (
  SELECT m.id AS message_id, r.id AS rule_id, r.reply, octet_length(encode(r.keyword)) AS b
  FROM m JOIN reply_rules r ON r.keyword IS NOT NULL AND strpos(m.t, {fold_sql('r.keyword')}) > 0)
SELECT message_id, rule_id, reply FROM h
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY b DESC, rule_id) = 1
"""

MARK_MESSAGES_READ_SQL = f"""
WITH a AS (
  SELECT {norm_sql('receiver')} AS u, max(created_at) AS last FROM chat_messages
  WHERE {norm_sql('sender')} = 'admin' GROUP BY 1)
SELECT m.id, CASE WHEN {norm_sql('m.receiver')} = 'admin' AND m.created_at <= a.last THEN true
                  ELSE m.is_read END AS is_read
FROM chat_messages m LEFT JOIN a ON a.u = {norm_sql('m.sender')}
"""

_REPLY_PARTS = f"""
q AS (
  SELECT id, created_at, {fold_sql('content')} AS t FROM chat_messages
  WHERE {norm_sql('receiver')} = 'admin' AND {norm_sql('sender')} NOT IN ('admin','bot')),
r AS (
  SELECT q.id AS message_id, rr.id AS rule_id, rr.reply FROM q JOIN reply_rules rr
    ON rr.keyword IS NOT NULL AND strpos(q.t, {fold_sql('rr.keyword')}) > 0
  QUALIFY row_number() OVER (PARTITION BY q.id ORDER BY octet_length(encode(rr.keyword)) DESC, rr.id) = 1),
p AS (
  SELECT q.id AS message_id, min(pr.id) AS product_id FROM q JOIN products pr
    ON {norm_sql('pr.status')} = 'active' AND strpos(q.t, {fold_sql('pr.name')}) > 0
  GROUP BY 1),
a AS (
  SELECT q.id AS message_id, q.created_at, r.rule_id, r.reply,
         CASE WHEN r.rule_id IS NULL THEN p.product_id END AS product_id
  FROM q LEFT JOIN r ON r.message_id = q.id LEFT JOIN p ON p.message_id = q.id)
"""

AUTO_REPLY_SQL = "WITH" + _REPLY_PARTS + """
SELECT a.message_id,
  CASE WHEN a.rule_id IS NOT NULL THEN 'rule' WHEN a.product_id IS NOT NULL THEN 'product' ELSE 'fallback' END AS source,
  a.rule_id, a.product_id,
  CASE WHEN a.rule_id IS NOT NULL THEN a.reply
       WHEN a.product_id IS NOT NULL THEN 'Bạn có thể tham khảo sản phẩm ' || pr.name || ': /products/'
            || coalesce(pr.slug, '') || ' (ảnh: ' || coalesce(pr.image, '') || ')'
       ELSE 'Xin lỗi, tôi chưa hiểu câu hỏi của bạn!' END AS reply
FROM a LEFT JOIN products pr ON pr.id = a.product_id
"""

ROUTE_MESSAGES_SQL = "WITH" + _REPLY_PARTS + f"""
SELECT a.message_id, CASE WHEN online THEN 'admin_alert' ELSE 'bot_reply' END AS action,
  CASE WHEN online THEN NULL WHEN a.rule_id IS NOT NULL THEN 'rule'
       WHEN a.product_id IS NOT NULL THEN 'product' ELSE 'fallback' END AS source,
  CASE WHEN online THEN NULL ELSE a.rule_id END AS rule_id,
  CASE WHEN online THEN NULL ELSE a.product_id END AS product_id
FROM (SELECT a.*, EXISTS (SELECT 1 FROM chat_messages m WHERE {norm_sql('m.sender')} = 'admin'
        AND m.created_at <= a.created_at AND a.created_at <= m.created_at + INTERVAL 15 MINUTE) AS online
      FROM a) a
"""

MESSAGE_DELIVERY_SQL = f"""
WITH log AS (
    SELECT *, min(CASE WHEN kind = 'disconnect' THEN requested_at END) OVER (
        PARTITION BY socket_id ORDER BY requested_at, id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS closes
    FROM shop_requests
    WHERE kind IN ('register', 'disconnect') AND socket_id IS NOT NULL AND requested_at IS NOT NULL
), opened AS (
    SELECT {norm_sql('party')} AS party, requested_at AS opened, closes FROM log WHERE kind = 'register'
), sent AS (
    SELECT id AS message_id, {norm_sql('receiver')} AS party, created_at FROM chat_messages
    WHERE created_at IS NOT NULL AND {norm_sql('receiver')} NOT IN ('', 'bot')
), judged AS (
    SELECT *, EXISTS (SELECT 1 FROM opened o WHERE o.party = s.party AND o.opened <= s.created_at
                      AND (o.closes IS NULL OR o.closes > s.created_at)) AS live,
           (SELECT min(o.opened) FROM opened o WHERE o.party = s.party AND o.opened >= s.created_at) AS next_open
    FROM sent s
)
SELECT message_id, live, CASE WHEN live THEN created_at ELSE next_open END AS delivered_at FROM judged
"""
