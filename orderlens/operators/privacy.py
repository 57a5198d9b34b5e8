"""Pseudonyms for personal details: equal values stay equal, and only the secret's holder can test a guess."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of the order exports that tell who ordered, where and how they paid.
PERSONAL_TEXTS = ("order_number", "payment_type", "deliver_address")
ROUNDS = 8


def keyed_digest(secret: Column, *values: Column) -> Column:
    """A one-way text for the values that can't be worked out without the secret."""
    inner = F.sha2(F.concat_ws(":", secret, *values), 256)
    return F.sha2(F.concat_ws(":", secret, inner), 256)


def keyed_number(secret: Column, number: Column) -> Column:
    """Another 64-bit number for each one; two numbers never share one.

    The halves of the number are mixed in turn, each time by a keyed digest of the other half, which
    only the secret can undo.
    """
    def mixed(halves: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", secret, turn.cast("string"), halves.low.cast("string")), 256)
        return F.struct(halves.low.alias("high"), halves.high.bitwiseXOR(F.conv(F.left(digest, F.lit(8)), 16, 10).cast("long")).alias("low"))

    start = F.struct(F.shiftrightunsigned(number, 32).alias("high"), number.bitwiseAND(F.lit(0xFFFFFFFF)).alias("low"))
    joined = F.reduce(F.sequence(F.lit(1), F.lit(ROUNDS)), start, mixed, lambda halves: F.shiftleft(halves.high, 32).bitwiseOR(halves.low))
    return F.when(number.isNotNull(), joined)


def without_personal_details(exports: DataFrame, secret: DataFrame) -> DataFrame:
    """Order exports with pseudonyms for account, file, order number, payment and address.

    ``secret`` is a table with one text. It is joined in rather than written into the plan, as plans
    end up in logs. The file name after the last ``/`` stays, since it may name the platform.
    """
    key = F.col("_secret")
    rows = exports.crossJoin(F.broadcast(secret.toDF("_secret")))
    texts = {name: F.when(F.col(name).isNotNull(), keyed_digest(key, F.lit(name), F.col(name))) for name in PERSONAL_TEXTS}
    folder = keyed_digest(key, F.lit("source_file"), F.col("source_file"))
    return rows.withColumns({
        **texts, "customer_id": keyed_number(key, F.col("customer_id")),
        "source_file": F.when(F.col("source_file").isNotNull(), F.concat(folder, F.lit("/"), F.regexp_extract("source_file", "[^/]*$", 0))),
    }).select(*exports.columns)
