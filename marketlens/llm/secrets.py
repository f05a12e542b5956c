"""Secret scanning with corpus-wide ownership counts.

Patterns find candidates in every text; then the corpus itself says which are worth an alarm. A
value that many owners have in their repositories is an example that everybody copied. A value
that belongs to few owners and looks random is probably a live credential.

Everything runs as Spark expressions. A pattern's places come from splitting the text at it: the
lengths of the pieces and of the matches between them add up to positions in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import workspace

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"

#: kind: pattern, group that holds the secret, characters it needs at least. The order breaks ties.
PATTERNS = {"assign": (ASSIGN, 2, 8), "access": (ACCESS, 0, 16), "hex": (HEX, 0, 32)}
#: Cheap tests that a text must pass before its matches are placed.
HINTS = {"assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]""", "access": "AKIA[A-Z0-9]{12}",
         "hex": "[0-9a-f]{32}"}
LIVE = "live"

SPAN = "struct<start:int,place:int,kind:string,end:int,value:string,value_start:int>"


#: Folds grow their result in blocks of so many, since every step copies what its block has so far.
BLOCK = 128


def _running(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Map an array while a position runs along: `step` gives the new position and the element's result."""
    def inner(acc: Column, x: Column) -> Column:
        at, out = step(acc["at"], x)
        return F.struct(at.cast("int").alias("at"), F.concat(acc["out"], F.array(out)).alias("out"))

    def outer(acc: Column, block: Column) -> Column:
        part = F.aggregate(F.slice(items, block * BLOCK + 1, BLOCK), F.struct(acc["at"].alias("at"), F.array().cast(f"array<{kind}>").alias("out")), inner)
        return F.struct(part["at"].alias("at"), F.concat(acc["out"], F.array(part["out"])).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("out"))
    blocks = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int"))
    return F.when(F.size(items) > 0, F.flatten(F.aggregate(blocks, begin, outer)["out"])).otherwise(F.array().cast(f"array<{kind}>"))


def _spans(text: Column, place: int, kind: str) -> Column:
    pattern, group, least = PATTERNS[kind]
    if kind == "hex":
        pattern = f"[0-9a-f]{{{least},}}"  # finds the same runs, without listing the short ones
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    pieces = F.split(text, pattern, -1)

    def span(at: Column, x: Column) -> tuple[Column, Column]:
        start = at + F.length(x["piece"])
        end = start + F.length(x["whole"])
        # The value ends the match.
        return end, F.struct(start.alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), end.alias("end"),
                             x["value"].alias("value"), (end - F.length(x["value"])).alias("value_start"))

    def placed(rows: Column) -> Column:
        return F.filter(_running(rows, span, SPAN), lambda s: F.length(s["value"]) >= least)

    rows = F.arrays_zip(F.slice(pieces, 1, F.size(whole)).alias("piece"), whole.alias("whole"), value.alias("value"))
    # Inside the lambda the matches are a value that is there already, not found again for every block.
    found = F.transform(F.array(rows), placed)[0]
    return F.when(text.rlike(HINTS[kind]), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def candidates(text: Column | str) -> Column:
    """All candidate spans of a text by start, then kind: leftmost, not overlapping within a kind.

    Places count code points, the end is exclusive. NULL counts as an empty text.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_sort(F.concat(*[_spans(text, i, k) for i, k in enumerate(PATTERNS)]))


def ownership(spans: DataFrame, repository: str, owner: str) -> DataFrame:
    """(value_hash, length, repositories, owners): in how many distinct ones each value occurs.

    `spans` has one row per candidate with its `value`. Pairs are made distinct first, so a value
    that is copied a million times costs one row per place in the shuffle.
    """
    return (spans.select(F.sha2("value", 256).alias("value_hash"), F.length("value").alias("length"),
                         F.col(repository).alias("_repo"), F.col(owner).alias("_owner")).distinct()
            .groupBy("value_hash", "_owner").agg(F.count(F.lit(1)).alias("_repos"), F.max("length").alias("length"))
            .groupBy("value_hash").agg(F.max("length").alias("length"), F.sum("_repos").alias("repositories"),
                                       F.count(F.lit(1)).alias("owners")))


def looks_random(value: Column) -> Column:
    """At least eight different characters, a digit among them, and none of the usual fillers."""
    chars = F.size(F.array_distinct(F.split(value, "")))
    return (chars >= 8) & value.rlike("[0-9]") & ~value.rlike("(?i)example|changeme|placeholder|xxxx|test|dummy|your_")


def scan(docs: DataFrame, repository: str = "doc_id", owner: str = "source", text: str = "text",
         copied_owners: int = 5, keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` of `docs` (all by default), with `secrets`: spans, ownership counts and verdicts.

    `secrets` is an array sorted by start and kind, of {start, end, kind, value_start, owners,
    repositories, live}. A candidate is live if fewer than `copied_owners` owners have its value
    and it looks random. Texts without candidates, NULL texts too, get an empty array. A NULL
    owner or repository counts as one of its own. Repeated rows stay, each with its result; a
    column that is already named `secrets` is replaced.
    """
    kept = [c for c in keep or docs.columns if c != "secrets"]
    row = F.struct(*[F.col(c) for c in kept])
    found = docs.select(row.alias("_row"), F.col(repository).alias("_repository"), F.col(owner).alias("_owner"),
                        candidates(text).alias("_spans"))
    return judge(found, copied_owners).select("_row.*", "secrets")


def judge(found: DataFrame, copied_owners: int) -> DataFrame:
    """(_row, _repository, _owner, _spans) to (_row, secrets): count owners and decide.

    Only rows with candidates take part in the joins. Their row numbers are fixed by writing
    them out first, so a task that runs again cannot number them anew.
    """
    found = workspace.stage(found.withColumn("_id", F.monotonically_increasing_id()))
    some = found.where("size(_spans) > 0")
    spans = some.select("_id", "_repository", "_owner", F.explode("_spans").alias("_span")).select(
        "*", F.col("_span.value").alias("value"))
    counts = ownership(spans, "_repository", "_owner")
    # Joining on the length as well makes Spark deal both sides anew, which lets adaptive
    # execution split a value that a large part of the corpus shares.
    judged = (spans.withColumn("value_hash", F.sha2("value", 256)).withColumn("length", F.length("value"))
              .join(counts, ["value_hash", "length"])
              .select("_id", F.struct(
                  "_span.start", "_span.place", "_span.end", "_span.kind", "_span.value_start", "owners", "repositories",
                  ((F.col("owners") < copied_owners) & looks_random(F.col("value"))).alias("live")).alias("_judged"))
              .groupBy("_id").agg(F.array_sort(F.collect_list("_judged")).alias("secrets")))
    kind = judged.schema["secrets"].dataType
    with_some = some.select("_id", "_row").join(judged, "_id").select("_row", "secrets")
    return with_some.unionByName(found.where("size(_spans) = 0").select("_row", F.array().cast(kind).alias("secrets")))


def mask_live(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with the value of every live secret replaced; copied examples stay readable."""
    live = F.filter(secrets, lambda s: s["live"])
    by_value = F.array_sort(F.transform(live, lambda s: F.struct(s["value_start"].alias("value_start"), s["end"].alias("end"))))

    def gap(at: Column, s: Column) -> tuple[Column, Column]:
        # Overlapping values, such as a hex run inside an assignment, are masked as one.
        return F.greatest(at, s["end"]), F.struct(at.alias("after"), s["value_start"].alias("until"), s["end"].alias("end"))

    def masked(block: Column) -> Column:
        # Places are counted from the start of the block's own part of the text.
        first = block[0]["after"]
        part = F.substring(text, first + 1, F.element_at(block, -1)["until"] - first)
        return F.transform(F.array(part), lambda p: F.array_join(F.transform(block, lambda g: F.concat(
            F.substring(p, g["after"] - first + 1, g["until"] - g["after"]), F.lit(mask))), ""))[0]

    def joined(gaps: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(gaps), F.lit(BLOCK))
        parts = F.filter(F.transform(starts, lambda i: F.filter(F.slice(gaps, i, BLOCK), lambda g: g["until"] >= g["after"])), lambda b: F.size(b) > 0)
        return F.concat(F.array_join(F.transform(parts, masked), ""), F.substring(text, F.array_max(gaps["end"]) + 1, F.length(text)))

    gaps = F.transform(F.array(by_value), lambda v: _running(v, gap, "struct<after:int,until:int,end:int>"))[0]
    return F.when(F.size(live) > 0, F.transform(F.array(gaps), joined)[0]).otherwise(text)
