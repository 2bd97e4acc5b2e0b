"""Entry points for the chat jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopframe.operators import messaging as T
from shopframe.plans.outputs import materialize, run_folder
from shopframe.sources.tables import Tables


def chat_contacts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return T.chat_contacts(t.chat_messages, t.customers)


def conversation_threads(spark: SparkSession, base: str, user_ids=None) -> DataFrame:
    return T.conversation_threads(Tables(spark, base).chat_messages, user_ids)


def unread_digest(spark: SparkSession, base: str, receiver: str = T.ADMIN) -> DataFrame:
    return T.unread_digest(Tables(spark, base).chat_messages, receiver)


def message_delivery(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return T.message_delivery(t.chat_messages, t.shop_requests)


def match_reply_rules(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return T.match_reply_rules(T.customer_questions(t.chat_messages), t.reply_rules)


def auto_reply(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return T.auto_reply(t.chat_messages, t.reply_rules, t.products)


def rules_from_text(spark: SparkSession, base: str, prompt: str = T.DEFAULT_PROMPT) -> DataFrame:
    return T.rules_from_text(T.admin_texts(Tables(spark, base).chat_messages), prompt)


def mark_messages_read(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Write the next messages snapshot and return it."""
    m = Tables(spark, base).chat_messages
    out = run_folder(spark, "mark_messages_read", run_id)
    return materialize(T.mark_messages_read(m, T.admin_read_actions(m)), f"{out}/messages")
