"""Find secrets in texts: known key formats, and other strings that look random.

Known formats are found by pattern.  Other long tokens are judged by two character Markov
models, one of random strings and one of ordinary identifiers, compared by log-likelihood
ratio.  They learn from labelled samples: the caller's, or ones made here from hashes (random)
and from common words joined the way identifiers are (ordinary).

Everything runs as DataFrame expressions; only the models, whose size the alphabet bounds,
reach every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.session import materialize

# Common words of English, German, French and Spanish, of which identifiers are made.
WORDS = """
about access account action active address after answer before between build cache change client code
common config content count create current data date default delete description document email error
event export field file filter first format function group handler image index information input
international item language last length level library list local management manager message method
model module name number object option order other output page parameter password path people position
process product project public quality question random record report request response result return
school search section server service session should source start state status string system table
target text their thing time title token type update user value version which window work world
aber arbeit auch aus bei beschreibung datei durch ein eine einheit entwicklung gesellschaft haben heute
kein kunden leben mehr moeglichkeit nicht oder schule sprache ueber und verbindung verwaltung wissenschaft zeit zwischen
avec aussi autre beaucoup chose dans elle entre faire gouvernement jour leur mais monde nous nouveau pour
quelque question sans sont tout travail une vous
ahora ayuntamiento como cuando desde donde entre esta gobierno hacer mientras mundo nosotros nuestro para porque
pueblo que siempre tiempo todos trabajo una vida
""".split()
SAMPLES = 20_000

ASSIGNMENT = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# Runs of a key's own characters, with the least length that counts.
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_KEY = r"[0-9a-f]{16,}"
LONG_TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
ASSIGNED_LENGTH = 12
KINDS = ("assign", "access", "hex", "random")
# Natural logarithm of the odds, 1 to 10,000, that a long token is a secret.
LOG_ODDS = 9.21
SPAN = "array<struct<start: int, kind: int, end: int, value: string>>"


def _spans(text: Column, pattern: str, kind: int, group: int = 0) -> Column:
    """All matches of a pattern, left to right, as (start, kind, end, value) in code points.

    The text between the matches gives their positions; texts without a match skip that.
    """
    regex = F.lit(pattern)
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("value"),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        found = F.when(part["match"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(span)))
        return F.struct(end.alias("at"), found.alias("found"))

    none = F.array().cast(SPAN)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda s: s["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def known_secrets(text: Column) -> Column:
    """Spans of the known formats: assignments of long values, access keys and hex keys."""
    assigned = F.filter(_spans(text, ASSIGNMENT, 0, 2), lambda s: F.length(s["value"]) >= ASSIGNED_LENGTH)
    return F.concat(assigned, _spans(text, ACCESS_KEY, 1), _spans(text, HEX_KEY, 2))


def _outside(tokens: Column, spans: Column) -> Column:
    """Tokens that share no character with any of the spans."""
    apart = lambda t: ~F.exists(spans, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    return F.filter(tokens, apart)


def _pair(token: Column, at: Column) -> Column:
    """A number for two characters of an ASCII token from position ``at``, 1-based."""
    return F.ascii(token.substr(at, F.lit(1))) * 128 + F.ascii(token.substr(at + 1, F.lit(1)))


def labelled_samples(spark: SparkSession, count: int = SAMPLES) -> DataFrame:
    """``count`` random strings and as many ordinary identifiers: (token, is_random).

    Random ones are hashes in base 64, some in one case.  Ordinary ones are two to five words in
    the usual styles, long numbers, and rules drawn with one sign.  Every run makes the same ones.
    """
    rows = spark.range(count)
    draw = lambda *keys: F.shiftrightunsigned(F.xxhash64("id", *map(F.lit, keys)), 1)
    signs = F.substring(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))), 1, 42)
    case = F.col("id") % 4
    signs = F.when(case == 0, F.lower(signs)).when(case == 1, F.upper(signs)).otherwise(signs)

    words = F.array(*map(F.lit, WORDS))
    number = (draw("number") % 10_000).cast("string")
    chosen = [F.get(words, (draw("word", i) % len(WORDS)).cast("int")) for i in range(5)]
    chosen = F.slice(F.array(*chosen), 1, (draw("words") % 4 + 2).cast("int"))
    chosen = F.when(draw("numbered") % 4 == 0, F.concat(chosen, F.array(number))).otherwise(chosen)
    style = draw("style") % 12
    plain = (
        F.when(style < 4, F.array_join(chosen, "")).when(style < 6, F.array_join(chosen, "_"))
        .when(style == 6, F.array_join(chosen, "-")).when(style == 7, F.array_join(chosen, "/"))
        .when(style == 8, F.upper(F.array_join(chosen, "_")))
        .when(style == 9, F.array_join(F.transform(chosen, F.initcap), ""))
        .when(style == 10, F.concat(draw("long").cast("string"), number))
        .otherwise(F.repeat(F.get(F.array(*map(F.lit, "=-_+/")), (draw("sign") % 5).cast("int")), F.lit(30)))
    )
    return rows.select(signs.alias("token"), F.lit(True).alias("is_random")).union(
        rows.select(plain.alias("token"), F.lit(False).alias("is_random"))
    )


def likelihood_ratios(samples: DataFrame) -> DataFrame:
    """Train both models from rows (token, is_random).

    Returns one row with ``ratios``: for each pair of ASCII characters, the log-likelihood
    ratio of the second after the first.  Unseen pairs are smoothed by one count.
    """
    letters = 67  # characters of a long token, and the full stop of an assigned value
    places = F.sequence(F.lit(1), F.length("token") - 1)
    long = samples.filter(F.length("token") > 1)
    pairs = long.select("is_random", F.explode(F.transform(places, lambda i: _pair(F.col("token"), i))).alias("pair"))
    count = lambda kind: F.count(F.when(F.col("is_random") == kind, 1))
    seen = pairs.groupBy("pair").agg(count(True).alias("random"), count(False).alias("plain"))
    first = (F.col("pair") / 128).cast("int").alias("first")
    after = seen.groupBy(first).agg(F.sum("random").alias("all_random"), F.sum("plain").alias("all_plain"))
    every = samples.sparkSession.range(128 * 128).select(F.col("id").cast("int").alias("pair"))
    every = every.join(seen, "pair", "left").withColumn("first", first).join(after, "first", "left").na.fill(0)
    chance = lambda n, total: (F.col(n) + 1) / (F.col(total) + letters)
    ratio = F.log(chance("random", "all_random") / chance("plain", "all_plain"))
    rows = every.select(F.struct("pair", ratio.alias("ratio")).alias("row"))
    return rows.agg(F.transform(F.sort_array(F.collect_list("row")), lambda r: r["ratio"]).alias("ratios"))


def find_secrets(docs: DataFrame, text: str = "text", samples: DataFrame | None = None) -> DataFrame:
    """Replace the text by ``spans``: every secret as (start, kind, end, value), by start.

    ``kind`` is a position in ``KINDS``; positions count code points, the end exclusive.
    Null and empty texts have no spans.  Other columns stay as they are, whatever their names,
    but for one called ``spans``.  ``samples`` (token, is_random) train the models;
    ``labelled_samples`` does by default.
    """
    others = [c for c in docs.columns if c not in (text, "spans")]
    whole = F.coalesce(F.col(text), F.lit(""))
    row = F.struct(*[F.col(c) for c in others], F.lit(0).alias("")).alias("row")
    scanned = docs.select(row, known_secrets(whole).alias("known"), _spans(whole, LONG_TOKEN, 3).alias("long"))
    scanned = scanned.select("row", "known", _outside(F.col("long"), F.col("known")).alias("long"))
    ratios = materialize(likelihood_ratios(samples or labelled_samples(docs.sparkSession))).scalar()

    def looks_random(span: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(span["value"]) - 1)
        add = lambda total, i: total + F.get(F.col("ratios"), _pair(span["value"], i))
        return F.aggregate(places, F.lit(0.0), add) > LOG_ODDS

    judged = scanned.withColumn("ratios", F.when(F.size("long") > 0, ratios))
    found = F.concat("known", F.filter("long", looks_random))
    judged = judged.select("row", F.sort_array(found).alias("spans"))
    return judged.select(*[F.col("row")[c].alias(c) for c in others], "spans")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of known formats, a digest of their places, and all spans."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(listed(F.filter(spans, lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
        count(3).alias("n_random"),
    )
