"""Credentials in texts, told apart by how many owners publish them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raqim.llm.common import stored

# Each kind's pattern, the group that holds the credential, and its least length.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
    # Any other long word that mixes letters and digits, if few owners have it.
    "owned": (r"[A-Za-z0-9_-]{20,}", 0, 20),
}
BASE = ("assign", "access", "hex")
# Bare runs are searched at their least length: shorter ones are as good as no match.
SEARCHED = {"access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}


def _spans(kind: str) -> Column:
    """The matches of ``kind`` as structs ``start, kind, end, value``.

    Spark returns what a pattern matches but not where.  The pieces between the
    matches, of which there is one more, give the places."""
    pattern, group, least = KINDS[kind]
    pattern = SEARCHED.get(kind, pattern)
    number = list(KINDS).index(kind)
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    lengths = F.zip_with(
        F.split("text", pattern), F.col(kind), lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match"))
    )

    def add(found: Column, step: Column) -> Column:
        start = found["at"] + step["gap"]
        end = start + F.coalesce(F.length(step["match"]), F.lit(0))
        value = F.regexp_extract(step["match"], pattern, group) if group else step["match"]
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), value.alias("value"))
        long_enough = F.coalesce(F.length(value) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(found["spans"], F.array(span))).otherwise(found["spans"]).alias("spans"))

    placed = F.aggregate(lengths, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda found: found["spans"])
    return F.when(F.size(kind) > 0, placed).otherwise(empty)


def describe(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame, repository: Column, owner: Column, most_owners: int = 2, most_repositories: int = 20) -> DataFrame:
    """Find credentials in every whole ``text``: ``doc_id``, the arrays ``base``
    and ``spans`` (structs ``start, kind, end, value``, by start, in code
    points), ``repositories``, ``n_live`` and ``n_examples``.

    ``base`` holds assignments to names like "password", access keys and long
    hexadecimal numbers.  How widely each credential is copied is counted over
    the whole corpus, in distinct ``repository`` and ``owner`` values.  One that
    more than ``most_owners`` owners publish, or that stands in more than
    ``most_repositories`` repositories, is an example from documentation; any
    other looks live.  ``spans`` adds to ``base`` the other long words of
    letters and digits that look live, and ``repositories`` says for each of
    ``spans`` in how many repositories its credential stands.

    Null texts are empty, and a null repository or owner counts as one of its
    own.  Repeated rows count once in the frequencies and come back as often as
    they occur; other columns are ignored.
    """
    rows = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    matched = rows.select("*", *[F.regexp_extract_all("text", F.lit(SEARCHED.get(k, p)), F.lit(0)).alias(k) for k, (p, _, _) in KINDS.items()])
    mixed = lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[g-zG-Z]") & ~s["value"].startswith("AKIA")
    found = stored(
        matched.select(
            "doc_id",
            "text_hash",
            "repository",
            "owner",
            F.sort_array(F.concat(*map(_spans, BASE))).alias("base"),
            F.filter(_spans("owned"), mixed).alias("others"),
        ),
        "credentials",
    )
    each = found.select("doc_id", "text_hash", "repository", "owner", F.explode(F.concat("base", "others")).alias("span"))
    counted = (
        each.select(F.sha2("span.value", 256).alias("credential"), "repository", "owner")
        .distinct()
        .groupBy("credential", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("credential")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    # Stored, so that the join can split a credential that is copied everywhere.
    spread = stored(counted, "credential-spread")
    own = list(KINDS).index("owned")
    live = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    shown = live | (F.col("span.kind") != own)
    judged = (
        each.withColumn("credential", F.sha2("span.value", 256))
        .join(spread, "credential")
        .groupBy(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"))
        .agg(
            F.collect_set(F.when(live & (F.col("span.kind") == own), F.col("span"))).alias("added"),
            F.sort_array(F.collect_set(F.when(shown, F.struct("span", "repositories")))).alias("counted"),
            F.size(F.collect_set(F.when(live, F.col("span")))).alias("n_live"),
            F.size(F.collect_set(F.when(~live, F.col("span")))).alias("n_examples"),
        )
    )
    same = (F.col("text_hash") == F.col("of_hash")) & F.col("doc_id").eqNullSafe(F.col("of_id"))
    return found.join(judged, same, "left").select(
        "doc_id",
        "base",
        F.sort_array(F.concat("base", F.coalesce("added", F.array().cast(found.schema["base"].dataType)))).alias("spans"),
        F.coalesce(F.col("counted.repositories"), F.array().cast("array<bigint>")).alias("repositories"),
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_live", "n_examples")],
    )
