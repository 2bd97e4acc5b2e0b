"""Perceptual image fingerprints and nearest-image matching.

Fingerprint: an average hash.  The luminance image is divided into an 8x8
grid, each cell is averaged, and bit ``i`` (row-major, most significant
first) is set when cell ``i`` is brighter than the median of the 64 cell
means.  Images are fingerprinted once, as a table, in a vectorised pandas
UDF (numpy on Arrow batches).

Matching: the product whose fingerprint is nearest by Hamming distance, if
within ``max_distance`` bits (15), ties to the lower product id.  Fingerprints
are spread almost evenly over all 64 bits, so an index on part of them still
leaves each upload a share of the catalog to look at, and those pairs would
be far more rows than the tables have.  So every distinct upload is compared
with every distinct product without making a row per pair: both are cut into
16 slices, each pair of slices is one cell, and a cell compares its
fingerprints as numpy arrays and returns the best product per upload.  What
is shuffled is 16 times the fingerprints, however many pairs there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from shopframe.functions.text import leading_int, variant_list

GRID = 8
SLICES = 16
MAX_DISTANCE = 15


def hash_image(luminance, width: int, height: int) -> int:
    """Average hash of one image (row-major luminance of ``height`` x ``width``)."""
    h, w = int(height), int(width)
    img = np.asarray(luminance, dtype=np.float64).reshape(h, w)
    if h % GRID == 0 and w % GRID == 0:
        means = img.reshape(GRID, h // GRID, GRID, w // GRID).mean(axis=(1, 3)).ravel()
    else:
        rows = np.array_split(np.arange(h), GRID)
        cols = np.array_split(np.arange(w), GRID)
        means = np.array([img[np.ix_(r, c)].mean() if len(r) and len(c) else 0.0
                          for r in rows for c in cols])
    bits = (means > np.median(means)).astype(np.uint64)
    value = int((bits << np.arange(63, -1, -1, dtype=np.uint64)).sum())
    return value - (1 << 64) if value >= (1 << 63) else value


@pandas_udf(T.LongType())
def average_hash(luminance: pd.Series, width: pd.Series, height: pd.Series) -> pd.Series:
    return pd.Series([hash_image(lum, w, h) for lum, w, h in zip(luminance, width, height)],
                     dtype="int64")


def image_fingerprints(images: DataFrame) -> DataFrame:
    """``image, width, height, luminance`` -> ``image, fingerprint`` (one row per image)."""
    return images.select("image", average_hash("luminance", "width", "height").alias("fingerprint"))


def nearest_in_cell(uploads: pa.Table, products: pa.Table) -> pa.Table:
    """The nearest of ``products`` for each fingerprint of ``uploads``, the lowest id of equally near ones."""
    if not uploads.num_rows or not products.num_rows:
        uploads, products = uploads.slice(0, 0), products.slice(0, 0)
    products = products.take(pc.sort_indices(products, sort_keys=[("product_id", "ascending")], null_placement="at_start"))
    catalog = products["fingerprint"].to_numpy().view(np.uint64)
    at, distance = np.zeros(uploads.num_rows, np.int64), np.zeros(uploads.num_rows, np.int32)
    for i, fingerprint in enumerate(uploads["fingerprint"].to_numpy().view(np.uint64)):
        distances = np.bitwise_count(catalog ^ fingerprint)
        at[i] = distances.argmin()  # the first of equals
        distance[i] = distances[at[i]]
    return pa.table({"fingerprint": uploads["fingerprint"], "distance": distance, "product_id": products["product_id"].take(pa.array(at))})


def _in_cells(prints: DataFrame, own: str, other: str):
    """``prints`` grouped by cell: each is in one slice of its own side and meets all slices of the other."""
    return prints.select(
        "*", F.pmod(F.xxhash64("fingerprint"), F.lit(SLICES)).cast("int").alias(own),
        F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias(other)).groupBy("upload_slice", "product_slice")


def nearest_product_image(queries: DataFrame, catalog: DataFrame,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """For each query (``query_id, fingerprint``) the nearest product within ``max_distance``.

    ``catalog`` has ``product_id, fingerprint`` (products without an image
    left out).  Returns ``query_id, product_id, distance``; both NULL when no
    product is close enough.
    """
    known = F.col("fingerprint").isNotNull()
    # Renamed, as both sides may come from one table of fingerprints.
    uploads = queries.filter(known).select(F.col("fingerprint").alias("fingerprint")).distinct()
    products = catalog.filter(known).select(F.col("fingerprint").alias("fingerprint"), "product_id")
    result = T.StructType([T.StructField("fingerprint", T.LongType()), T.StructField("distance", T.IntegerType()),
                           T.StructField("product_id", catalog.schema["product_id"].dataType)])
    best = (_in_cells(uploads, "upload_slice", "product_slice")
            .cogroup(_in_cells(products, "product_slice", "upload_slice"))
            .applyInArrow(nearest_in_cell, result)
            .filter(F.col("distance") <= max_distance)
            .groupBy("fingerprint").agg(F.min(F.struct("distance", "product_id")).alias("_b")))
    return (queries.select("query_id", "fingerprint").join(best, "fingerprint", "left")
            .select("query_id", F.col("_b.product_id").alias("product_id"),
                    F.col("_b.distance").alias("distance")))


def suggest_products(uploads: DataFrame, catalog: DataFrame, products: DataFrame,
                     max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Nearest product per upload with the fields a chat suggestion shows."""
    best = nearest_product_image(uploads, catalog, max_distance)
    info = products.select(F.col("id").alias("product_id"), "name", "slug",
                           leading_int("price").alias("price"),
                           variant_list("size").alias("sizes"), variant_list("color").alias("colors"))
    return (best.join(info, "product_id", "left")
            .select(F.col("query_id").alias("message_id"), "product_id", "distance", "name", "slug",
                    "price", "sizes", "colors"))
