"""JSON-lines status messages with a fixed nested schema.

The schema is declared, not inferred: inference would cost a full pass and
could differ between batches of a stream.  Status and user ids are read as
64-bit integers straight from the JSON text, so 19-digit ids above 2**53
keep every digit.  A line is a document only if it is one complete JSON
object; empty and malformed lines are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strand.sources import Parsed, good_and_rejected, identity

_S, _L, _B = T.StringType(), T.LongType(), T.BooleanType()
_ARR = T.ArrayType(T.StringType())

# The 33 fields of the embedded user object, in document order.
USER_FIELDS = [
    ("id", _L), ("name", _S), ("screenName", _S), ("location", _S), ("description", _S),
    ("descriptionURLEntities", _ARR), ("isContributorsEnabled", _B), ("profileImageUrl", _S),
    ("profileImageUrlHttps", _S), ("isProtected", _B), ("followersCount", _L),
    ("profileBackgroundColor", _S), ("profileTextColor", _S), ("profileLinkColor", _S),
    ("profileSidebarFillColor", _S), ("profileSidebarBorderColor", _S),
    ("profileUseBackgroundImage", _B), ("showAllInlineMedia", _B), ("friendsCount", _L),
    ("createdAt", _S), ("favouritesCount", _L), ("utcOffset", _L),
    ("profileBackgroundImageUrl", _S), ("profileBackgroundImageUrlHttps", _S),
    ("profileBackgroundTiled", _B), ("profileBannerImageUrl", _S), ("lang", _S),
    ("statusesCount", _L), ("isGeoEnabled", _B), ("isVerified", _B), ("translator", _B),
    ("listedCount", _L), ("isFollowRequestSent", _B),
]

# The 17 top-level fields of a status message, plus the optional
# withheldInCountries array that some messages carry.
STATUS_FIELDS = [
    ("id", _L), ("createdAt", _S), ("text", _S), ("source", _S), ("isTruncated", _B),
    ("inReplyToStatusId", _L), ("inReplyToUserId", _L), ("isFavorited", _B),
    ("retweetCount", _L), ("isPossiblySensitive", _B), ("contributorsIDs", _ARR),
    ("userMentionEntities", _ARR), ("urlEntities", _ARR), ("hashtagEntities", _ARR),
    ("mediaEntities", _ARR), ("currentUserRetweetId", _L),
    ("user", T.StructType([T.StructField(n, t) for n, t in USER_FIELDS])),
    ("withheldInCountries", _ARR),
]

STATUS_SCHEMA = T.StructType([T.StructField(n, t) for n, t in STATUS_FIELDS])


def json_scan(
    lines: DataFrame, text: str = "value", schema: T.StructType = STATUS_SCHEMA, store: str | None = None
) -> Parsed:
    """Documents as the fields of ``schema`` after the identity columns; rejects with a reason.

    A document is a line that holds one complete JSON object and nothing else.
    A field whose value has another type than ``schema`` says is null.  As
    ``from_json`` stops after the first complete value, the line is parsed as a
    member that another one follows, which it must leave readable, and as the
    only element of an array.  ``store`` names a folder that takes documents and
    rejects from one pass over ``lines``.
    """
    v, own = F.col(text), identity(lines)
    around = T.StructType([T.StructField("doc", schema), T.StructField("end", T.IntegerType())])
    parsed = F.from_json(F.concat(F.lit('{"doc":'), v, F.lit(',"end":1}')), around)
    alone = F.json_array_length(F.concat(F.lit("["), v, F.lit("]"))) == 1
    whole = v.rlike(r"\A[ \t\r\n]*\{") & alone & (F.col("parsed.end") == 1)
    tagged = lines.select(*own, v.alias(text), v.alias("raw"), parsed.alias("parsed")).withColumn(
        "reason",
        F.when(F.trim("raw") == "", F.lit("empty")).when(~F.coalesce(whole, F.lit(False)), F.lit("malformed")),
    )
    bad = F.col("reason").isNotNull()
    document = F.when(~bad, F.col("parsed.doc")).alias("document")
    good, rejects = good_and_rejected(tagged.select(*own, document, F.when(bad, F.col("raw")).alias("raw"), "reason"), store)
    fields = [F.col("document")[f.name].alias(f.name) for f in schema.fields]
    return Parsed(good=good.select(*own, *fields), rejects=rejects.select(*own, "raw", "reason"))
