"""Entry points for fingerprints of catalog and chat images and for finding the product a picture shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators import similarity as SIM
from shopframe.session import stored
from shopframe.sources.tables import Tables


def image_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """One fingerprint per image path; of a path listed twice the lower id counts.

    Unreadable images, without pixels or with too few, are left out.
    """
    readable = Tables(spark, base).images.filter(
        (F.col("width") > 0) & (F.col("height") > 0) & (F.size("luminance") >= F.col("width") * F.col("height")))
    # Fingerprints are taken before paths are grouped, so that no pixels are moved.
    prints = SIM.image_fingerprints(readable.select(F.struct("path", "id").alias("image"), "width", "height", F.slice(
        "luminance", 1, F.col("width") * F.col("height")).alias("luminance")))
    return prints.groupBy(F.col("image.path").alias("image")).agg(F.min_by("fingerprint", "image.id").alias("fingerprint"))


def nearest_product_image(spark: SparkSession, base: str) -> DataFrame:
    """For each picture sent in chat, the product whose image is closest, if within 15 bits."""
    t = Tables(spark, base)
    prints = stored(image_fingerprints(spark, base), "nearest_product_image")
    # Products may share a photo: the lowest id stands for all with the same fingerprint.
    catalog = (t.products.select(F.col("id").alias("product_id"), "image").join(prints, "image")
               .groupBy("fingerprint").agg(F.min("product_id").alias("product_id")))
    uploads = t.chat_messages.select(F.col("id").alias("query_id"), "image").join(prints, "image")
    return SIM.suggest_products(uploads.select("query_id", "fingerprint"), catalog, t.products)
