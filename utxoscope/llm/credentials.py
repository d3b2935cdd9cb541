"""Find credentials in documents, linking the parts of multipart ones.

Strong kinds are reported wherever they stand: ``assign`` (a password-like name
given a value), ``access`` (an access key id) and ``hex`` (a long hex string).
Weak kinds also match harmless text, so they are reported only where the parts
of one credential stand together, within ``reach`` characters: an ``identifier``
or an ``opaque`` string needs its counterpart, an ``endpoint`` needs both.

Parts count only if they do not overlap, so a value is never its own counterpart; but
an endpoint may hold the others inside.

The parts of a document are joined as intervals: their starts and ends are filed in
cells as wide as the reach, where only the outermost ones of each role are kept. A weak
part looks for ends in its own cell and the one before, and for starts in its own and
the one after. No pair of parts is formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxoscope.llm.frames import store, with_row
from utxoscope.llm.native import spans

KINDS = ["assign", "access", "hex", "identifier", "opaque", "endpoint"]

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
IDENTIFIER = (r"""(?<![A-Za-z0-9])(?:ASIA|AIDA|AROA|AGPA|AIPA|ANPA|ANVA)[A-Z0-9]{12,}"""
              r"""|(?<![A-Za-z0-9])(?i:client|account|access|user)[_-]?(?i:id|name)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@+-]{3,}""")
OPAQUE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]*[0-9])(?=[A-Za-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{32,}"
ENDPOINT = r"""(?i:https?|wss?|ftp|jdbc:[a-z]+|postgres|mysql|redis|mongodb)://[^\s"'<>]+"""

PARTS = "array<struct<start:int,order:int,end:int>>"


def _parts(text: Column, pattern: str, kind: str, likely: Column, least=None) -> Column:
    """Spans of one kind as (start, order, end); the costly search runs only
    where ``likely`` holds."""
    found = spans(text, pattern)
    if least is not None:
        found = F.filter(found, least)
    return F.when(likely, F.transform(found, lambda x: F.struct(
        x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"), x["end"].alias("end")))) \
        .otherwise(F.array().cast(PARTS))


def _linked(weak: DataFrame, parts: DataFrame, reach: int) -> DataFrame:
    """The weak parts with all complementary parts within ``reach``."""
    role = F.when(F.col("order").isin(1, 3), "id").when(F.col("order") == 5, "place").otherwise("secret")

    def cell(place: str) -> Column:
        return F.floor(F.col(place) / reach)

    filed = parts.select("row", role.alias("role"), F.explode(F.array("start", "end")).alias("place"), F.col("start").alias("s")) \
        .select("row", "role", "place", (F.col("place") == F.col("s")).alias("starts"), cell("place").alias("cell")) \
        .groupBy("row", "cell", "starts", "role").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    own = weak.withColumn("own", role).withColumn("inner", F.when(F.col("order") == 5, F.col("start")).otherwise(F.col("end")))
    look = own.withColumns({"starts": F.lit(False), "from": F.col("start") - reach, "to": F.col("start")}) \
        .unionByName(own.withColumns({"starts": F.lit(True), "from": F.col("inner"), "to": F.col("end") + reach})) \
        .withColumn("cell", F.explode(F.sequence(cell("from"), cell("to"))))
    near = (F.col("first") <= F.col("to")) & (F.col("last") >= F.col("from"))
    return look.join(filed, ["row", "cell", "starts"]).where(near & (F.col("role") != F.col("own"))) \
        .groupBy("row", "start", "order", "end").agg(F.count_distinct("role").alias("roles")) \
        .where((F.col("order") != 5) | (F.col("roles") == 2)).select("row", "start", "order", "end")


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 200) -> DataFrame:
    """(id, spans) for every row: an array of (start, end, kind) in code points,
    end exclusive, ordered by start and then by the order of ``KINDS``.

    Null and empty texts have no spans; repeated rows are judged one by one; an
    empty table gives no rows. Matches of one kind never overlap, those of
    different kinds may.
    """
    t = F.coalesce(F.col("text"), F.lit(""))
    named = t.rlike(IDENTIFIER)
    found = with_row(docs, id=F.col(id_col), text=F.col(text_col)).select(
        "row", "id",
        F.concat(
            _parts(t, ASSIGN, "assign", t.rlike(ASSIGN), lambda x: F.length(F.regexp_extract(x["match"], ASSIGN, 2)) >= 6),
            _parts(t, ACCESS, "access", t.contains("AKIA"), lambda x: F.length(x["match"]) >= 20),
            _parts(t, HEX, "hex", t.rlike(HEX))).alias("strong"),
        F.concat(
            _parts(t, IDENTIFIER, "identifier", named),
            _parts(t, OPAQUE, "opaque", named | t.contains("AKIA")),
            _parts(t, ENDPOINT, "endpoint", named | t.contains("AKIA"))).alias("weak"))
    found = store(found, "secret-parts")
    weak = found.where("size(weak) > 0").select("row", F.inline("weak"))
    parts = found.where("size(weak) > 0").select("row", F.inline(F.concat("strong", "weak")))
    pairs = store(_linked(weak.where("order != 5"), parts.where("order != 5"), reach), "linked-parts")
    sure = found.where("size(weak) > 0").select("row", F.inline("strong")).unionByName(pairs)
    linked = pairs.unionByName(_linked(weak.where("order = 5"), sure, reach)).groupBy("row") \
        .agg(F.collect_list(F.struct("start", "order", "end")).alias("linked"))
    every = F.array_sort(F.concat("strong", F.coalesce("linked", F.array().cast(PARTS))))
    return found.join(linked, "row", "left").select("id", F.transform(every, lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"),
        F.element_at(F.array(*map(F.lit, KINDS)), x["order"] + 1).alias("kind"))).alias("spans"))


def redact(text: Column, found: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span of ``found`` (ordered by start) replaced by
    ``mark``; spans that overlap are replaced together."""
    def cut(acc: Column, x: Column) -> Column:
        new = F.concat(acc["out"], F.substring(text, acc["at"] + 1, x["start"] - acc["at"]), F.lit(mark))
        return F.struct(F.greatest(acc["at"], x["end"]).alias("at"),
                        F.when(x["start"] >= acc["at"], new).otherwise(acc["out"]).alias("out"))

    return F.aggregate(found, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                       lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
