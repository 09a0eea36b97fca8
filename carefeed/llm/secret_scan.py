"""Secrets in text: known credential formats, and strings that pass as random.

Formats are found by pattern. Other long tokens go through a battery of
randomness tests over the alphabet of the encoding they seem to use: chi-squared
uniformity of the symbols, runs above and below the alphabet's middle, and
serial correlation. Words and identifiers fail it; keys and hashes pass.

Whether a p-value counts as a failure depends on all tokens of the corpus:
Benjamini and Hochberg's procedure, with p-values weighted by token length since
long tokens carry more evidence, bounds the share of random strings among those
put aside as structured. It works on a histogram of p-values, so only a few
thousand counts meet in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carefeed.llm.frames import pack, saved

#: kind, pattern, and the fewest characters of a group that count.
#: Only runs that are long enough match the last two, which gives the same spans as filtering all runs.
FORMATS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        (2, 6),
    ),
    ("access", r"AKIA[A-Z0-9]{16,}", (0, 20)),
    ("hex", r"[0-9a-f]{24,}", (0, 24)),
)
KINDS = (*[kind for kind, _, _ in FORMATS], "random")
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

#: Alphabets of the encodings, in the order of their digits. URL-safe base64 is mapped to the plain one,
#: and lower-case base32 and base36 to upper case.
HEX = "0123456789abcdef"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE36 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

#: Steps of the p-value histogram for each power of ten, and the smallest power told apart.
STEPS, LEAST_POWER = 50, -40


def matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, found) for the leftmost non-overlapping matches; code points, end exclusive.

    The text between matches gives the positions: each match starts after the
    pieces and matches before it.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"))
    start = F.struct(
        F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("spans")
    )

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(F.filter(pairs, lambda p: p["found"].isNotNull()), start, step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(start["spans"])


def upper_tail(z: Column) -> Column:
    """P(Z > z) for a standard normal Z, by the usual logistic approximation (error below 0.0002)."""
    return 1 / (1 + F.exp(F.least(z * 1.5976 + F.pow(z, F.lit(3.0)) * 0.070566, F.lit(700.0))))


def randomness(tokens: DataFrame) -> DataFrame:
    """Adds ``p``: the p-value of the hypothesis that the symbols of ``found`` are independent and uniform."""
    alphabet = (
        F.when(F.col("found").rlike("^([0-9a-f]+|[0-9A-F]+)$"), F.lit(HEX))
        # Lower-case letters alone are most likely words; hardly any random key of this length has no digit.
        .when(F.col("found").rlike("^(?=.*[2-7])([2-7A-Z]+|[2-7a-z]+)$"), F.lit(BASE32))
        .when(F.col("found").rlike("^([0-9A-Z]+|(?=.*[0-9])[0-9a-z]+)$"), F.lit(BASE36))
        .otherwise(F.lit(BASE64))
    )
    plain = (
        F.when(F.col("alphabet") == HEX, F.lower("found"))
        .when(F.col("alphabet") != BASE64, F.upper("found"))
        .otherwise(F.translate("found", "-_", "+/"))
    )
    values = F.transform(F.split("plain", ""), lambda c: F.instr(F.col("alphabet"), c) - 1.0)
    neighbours = F.arrays_zip(
        F.slice("values", F.lit(1), F.size("values") - 1).alias("a"),
        F.slice("values", F.lit(2), F.size("values") - 1).alias("b"),
    )
    base, middle, n = F.col("base"), F.col("middle"), F.col("n")
    times = F.transform(F.array_distinct("values"), lambda v: F.size(F.filter("values", lambda w: w == v)))
    squares = F.aggregate(times, F.lit(0.0), lambda total, c: total + c.cast("double") * c)
    changes = F.size(F.filter("neighbours", lambda p: (p["a"] > middle) != (p["b"] > middle)))
    product = F.aggregate("neighbours", F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle))
    return (
        tokens.withColumn("alphabet", alphabet)
        .withColumn("plain", plain)
        .withColumn("values", values)
        .withColumns({"neighbours": neighbours, "n": F.size("values").cast("double"), "base": F.length("alphabet") * 1.0})
        .withColumn("middle", (base - 1) / 2)
        .withColumns({
            "uniformity": (base / n * squares - n - (base - 1)) / F.sqrt(2 * (base - 1) * (n - 1) / n),
            "runs": F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4),
            "serial": F.abs(product) / ((base * base - 1) / 12) / F.sqrt(n - 1),
        })
        .withColumn("p", F.least(
            3 * upper_tail(F.col("uniformity")),
            6 * upper_tail(F.col("runs")),
            6 * upper_tail(F.col("serial")),
            F.lit(1.0),
        ))
        .select(*tokens.columns, "p")
    )


def scan_secrets(documents: DataFrame, text: str = "text", lost: float = 0.05) -> DataFrame:
    """``documents`` without their text, with ``secrets``: array of (start, end, kind) in order.

    ``kind`` is one of KINDS; ``random`` spans never overlap those of the formats.
    At most about ``lost`` of the tokens put aside as structured are random.
    Null and empty texts have no secrets, rows are scanned one by one whatever
    their ids, and an input column named ``secrets`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    span = "struct<start:int,end:int,kind:int>"

    def known(order: int, pattern: str, group: int, least: int) -> Column:
        def counts(s: Column) -> Column:
            return F.length(F.regexp_extract(s["found"], pattern, group)) >= least

        def tagged(s: Column) -> Column:
            return F.struct(s["start"], s["end"], F.lit(order)).cast(span)

        return F.transform(F.filter(matches(whole, pattern), counts), tagged)

    formats = [known(order, pattern, *needed) for order, (_, pattern, needed) in enumerate(FORMATS)]
    tested = saved(
        pack(
            documents,
            ("secrets", text),
            id=F.monotonically_increasing_id(),
            known=F.concat(*formats),
            tokens=matches(whole, TOKEN),
        ),
        "secret-spans",
    )

    apart = ~F.exists("known", lambda k: (k["start"] < F.col("end")) & (F.col("start") < k["end"]))
    tokens = tested.select("id", "known", F.explode("tokens").alias("token")).select("id", "known", "token.*")
    tokens = saved(randomness(tokens).withColumn("apart", apart).drop("known", "found"), "secret-tests")
    length = F.col("end") - F.col("start")
    mean_length = tokens.agg(F.avg(length)).first()[0] or 1.0
    weighted = F.greatest(F.col("p") * mean_length / length, F.lit(10.0**LEAST_POWER))
    tokens = tokens.withColumn("power", F.ceil(F.log10(weighted) * STEPS))

    everything = Window.partitionBy(F.lit(0))
    ranked = tokens.groupBy("power").agg(F.count(F.lit(1)).alias("n")).select(
        "power",
        F.sum("n").over(everything.orderBy("power")).alias("below"),
        F.sum("n").over(everything).alias("all"),
    )
    holds = F.pow(F.lit(10.0), F.col("power") / STEPS) <= lost * F.col("below") / F.col("all")
    cut = ranked.filter(holds).agg(F.max("power")).first()[0]
    cut = LEAST_POWER * STEPS - 1 if cut is None else cut

    random = F.struct("start", "end", F.lit(len(FORMATS)).alias("kind")).cast(span)
    random = tokens.filter(F.col("apart") & (F.col("power") > cut)).groupBy("id").agg(F.collect_list(random).alias("random"))
    ordered = F.array_sort(
        F.transform(
            F.concat("known", F.coalesce("random", F.array().cast(f"array<{span}>"))),
            lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("order"), s["end"].alias("end")),
        )
    )
    names = F.array(*[F.lit(k) for k in KINDS])
    secrets = F.transform(
        ordered,
        lambda s: F.struct(s["start"], s["end"], F.element_at(names, s["order"] + 1).alias("kind")),
    )
    return tested.drop("tokens").join(random, "id", "left").select("row.*", secrets.alias("secrets"))
