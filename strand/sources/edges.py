"""Edge-list lines: ``src dst`` or ``src dst weight``.

Tokens are maximal runs of characters other than ASCII white space, so a
space before a tab or a trailing CR does not matter.  A good line has two
or three tokens, each made only of ASCII digits (leading zeros allowed)
with a value below 2**63; a third token is the weight and must be at least
1, otherwise the weight is 1.  Orientation is kept, self-loops stay and
repeated lines give repeated edges.

Rejected lines carry a reason, checked in this order: ``token_count``
(other than 2 or 3 tokens), ``not_integer`` and ``bad_weight``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strand.functions.numbers import unsigned_bigint
from strand.functions.tokens import tokens
from strand.sources import Parsed, good_and_rejected, identity


def edge_list_parse(lines: DataFrame, text: str = "value", store: str | None = None) -> Parsed:
    """Good lines as ``line_id, src, dst, weight``; the rest as ``line_id, raw, reason``.

    ``store`` names a folder that takes both from one pass over ``lines``.
    """
    toks, own = tokens(F.col(text)), identity(lines)
    staged = lines.select(*own, F.col(text).alias("raw"), toks.alias("t")).select(
        *own,
        "raw",
        F.size("t").alias("n"),
        unsigned_bigint(F.get("t", 0)).alias("src"),
        unsigned_bigint(F.get("t", 1)).alias("dst"),
        unsigned_bigint(F.get("t", 2)).alias("w"),
    )
    n = F.col("n")
    reason = (
        F.when(~n.isin(2, 3), F.lit("token_count"))
        .when(
            F.col("src").isNull() | F.col("dst").isNull() | ((n == 3) & F.col("w").isNull()),
            F.lit("not_integer"),
        )
        .when((n == 3) & (F.col("w") < 1), F.lit("bad_weight"))
    )
    weight = F.when(n == 3, F.col("w")).otherwise(F.lit(1).cast("bigint")).alias("weight")
    tagged = staged.select(*own, "src", "dst", weight, F.when(reason.isNotNull(), F.col("raw")).alias("raw"), reason.alias("reason"))
    good, rejects = good_and_rejected(tagged, store)
    return Parsed(good=good.select(*own, "src", "dst", "weight"), rejects=rejects.select(*own, "raw", "reason"))
