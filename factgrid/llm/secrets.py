"""Secret scan: known key patterns, and strings that pass randomness tests.

Known kinds are found by pattern. Other runs of key characters get a battery of
randomness tests in the alphabet that their characters suggest (hex, base32,
base64 or its URL-safe form). All of it is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factgrid.sinks.partitioned import stage_table
from factgrid.sources.tables import read_table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
# Issuers put short names before their keys, which are tested without them.
PREFIX = r"^(?:[A-Za-z0-9]{1,8}[_-]){1,3}(?=[A-Za-z0-9]{20,}$)"
# name, alphabet, pattern of the whole string, how often ordinary strings of the kind change between
# lower case, upper case, digits and signs, and the share of their characters that the alphabet has
ENCODINGS = (
    ("hex", "0123456789abcdef", r"^(?=.*[0-9])(?=.*[A-Fa-f])(?:[0-9a-f]+|[0-9A-F]+)$", 0.3, 0.4),
    ("base32", "abcdefghijklmnopqrstuvwxyz234567", r"^(?=.*[2-7])[A-Z2-7]+$", 0.1, 1.0),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", r"^(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/]+$", 0.35, 1.0),
    ("base64url", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", r"^(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9_-]+$", 0.36, 1.0),
)
# Chance that two characters of ordinary text are equal, and that three are.
SAME_TWO, SAME_THREE = 0.065, 0.0058
BLOCK = 128


def _once(value: Column, f) -> Column:
    """`f` of a value that is computed once, however often `f` uses it."""
    return F.element_at(F.transform(F.array(value), f), 1)


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost non-overlapping matches as structs (start, end, kind), in code points, in order."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if kind == 0:
        found = F.arrays_zip(found.alias("m"), F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("g"))
        width, keep = (lambda x: F.length(x["m"])), (lambda x: F.length(x["g"]) >= 6)
    else:
        width, keep = F.length, lambda x: F.lit(True)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    sizes = F.zip_with(gaps, found, lambda g, m: F.struct(g.alias("gap"), width(m).alias("width"), keep(m).alias("keep")))
    matches = F.filter(sizes, lambda x: x["width"].isNotNull())  # the text after the last match has none

    def walk(block: Column, start: Column) -> Column:
        def step(seen: Column, x: Column) -> Column:
            begin = seen["at"] + x["gap"]
            end = begin + x["width"]
            one = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), x["keep"].alias("keep"))
            return F.struct(end.alias("at"), F.concat(seen["all"], F.array(one)).alias("all"))

        empty = F.array().cast("array<struct<start:int,end:int,kind:int,keep:boolean>>")
        return F.aggregate(block, F.struct(start.alias("at"), empty.alias("all")), step, lambda s: s["all"])

    # Each step copies what was gathered before, so matches are walked in short blocks that know where they start.
    total = lambda xs, f: F.aggregate(xs, F.lit(0), lambda s, x: s + f(x))
    cut = lambda all_: F.transform(F.sequence(F.lit(0), F.size(all_), F.lit(BLOCK)), lambda i: F.slice(all_, i + 1, BLOCK))
    joined = lambda blocks, sizes: F.flatten(F.transform(blocks, lambda block, i: walk(block, total(F.slice(sizes, 1, i), lambda x: x))))
    lengths = lambda blocks: F.transform(blocks, lambda block: total(block, lambda x: x["gap"] + x["width"]))
    walked = _once(matches, lambda all_: _once(cut(all_), lambda blocks: _once(lengths(blocks), lambda sizes: joined(blocks, sizes))))
    kept = F.transform(F.filter(walked, lambda s: s["keep"]), lambda s: s.dropFields("keep"))
    return F.when(text.rlike(pattern), kept).otherwise(F.array().cast("array<struct<start:int,end:int,kind:int>>"))


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds z, to about two percent of itself."""
    a = F.abs(z)
    upper = F.lit(0.5) * F.exp(-0.717 * a - 0.416 * a * a)
    return F.when(z >= 0, upper).otherwise(1 - upper)


def _encoded(token: Column) -> Column:
    """A string without prefix and padding, and what its inferred encoding expects; nulls if no alphabet fits."""
    bare = F.regexp_replace(F.regexp_replace(token, "=+$", ""), PREFIX, "")
    kinds = [
        F.struct(F.lit(name).alias("encoding"), F.lit(alphabet).alias("alphabet"), F.lit(turns).alias("text_turns"), F.lit(within).alias("within"))
        for name, alphabet, _, turns, within in ENCODINGS
    ]
    kind = F.coalesce(*[F.when(bare.rlike(e[2]), k) for e, k in zip(ENCODINGS, kinds)])
    shown = F.when(kind["encoding"].startswith("base64"), bare).otherwise(F.lower(bare))
    return F.struct(kind.alias("kind"), shown.alias("shown"), F.regexp_count(bare, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")).alias("stretches"))


def randomness(token: Column) -> Column:
    """Test one string of key characters.

    Returns a struct: `encoding` (null if no alphabet fits), `n` characters,
    `p_text` and `random`. `p_text` is the chance that an ordinary string of this length and kind
    looks as random in three tests, whose chances are multiplied by Fisher's method: how evenly it uses
    its alphabet (chi-squared), how often it runs from one kind of character to another, and how little each
    character depends on the one before. `random` tells whether the same three
    statistics agree with random data at a level of 0.001 for each string.
    """

    def measure(t: Column) -> Column:
        n, alphabet = F.length(t["shown"]).cast("double"), t["kind"]["alphabet"]
        k = F.length(alphabet).cast("double")
        chars = F.filter(F.split(t["shown"], ""), lambda c: c != "")
        codes = F.transform(chars, lambda c: F.instr(alphabet, c).cast("double") - (k + 1) / 2)
        squares = F.aggregate(chars, F.lit(0.0), lambda s, c: s + n - F.length(F.replace(t["shown"], c, F.lit(""))))
        pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        total = lambda xs, f: F.aggregate(xs, F.lit(0.0), lambda s, x: s + f(x))
        return F.struct(
            t["kind"].alias("kind"), n.alias("n"), k.alias("k"), (k / n * squares - n).alias("chi"), (t["stretches"] - 1.0).alias("changes"),
            total(codes, lambda x: x * x).alias("spread"),
            total(pairs, lambda p: p["a"] * p["b"]).alias("serial"),
            total(pairs, lambda p: ((p["a"] < 0) != (p["b"] < 0)).cast("double")).alias("turns"),
        )

    def judge(m: Column) -> Column:
        n, k, kind = m["n"], m["k"], m["kind"]
        text_mean = k + k * (n - 1) * SAME_TWO - n
        text_sd = k * F.sqrt(4 * (SAME_THREE - SAME_TWO**2) * n + 2 * F.lit(SAME_TWO))
        chi_z = (m["chi"] - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        turn_z = (m["turns"] - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        serial_z = m["serial"] / F.greatest(m["spread"], F.lit(1e-9)) * F.sqrt(n)
        rate = kind["text_turns"]
        # Characters next to each other are of one kind in ordinary strings, so their codes are alike.
        chances = (
            _tail((text_mean - m["chi"]) / text_sd) * F.pow(kind["within"], n),
            _tail((m["changes"] - (n - 1) * rate) / F.sqrt((n - 1) * rate * (1 - rate))),
            _tail(F.sqrt(n) * (1 - 2 * rate) - serial_z),
        )
        surprise = -sum(F.log(F.greatest(p, F.lit(1e-300))) for p in chances)
        return F.struct(
            kind["encoding"].alias("encoding"), n.cast("int").alias("n"),
            (F.exp(-surprise) * (1 + surprise + surprise * surprise / 2)).alias("p_text"),
            ((chi_z < 4.0) & (F.abs(turn_z) < 3.3) & (F.abs(serial_z) < 3.3)).alias("random"),
        )

    return _once(_once(_encoded(token), measure), judge)


def _candidates(text: Column) -> Column:
    located = _spans(text, CANDIDATE, 3)
    tested = F.transform(
        located,
        lambda s: F.struct(s.alias("span"), randomness(F.substring(text, s["start"] + 1, s["end"] - s["start"])).alias("test")),
    )
    return F.filter(tested, lambda c: c["test"]["encoding"].isNotNull())


def _cutoffs(scanned: DataFrame, share: float) -> DataFrame:
    """Per encoding and length band, the largest `p_text` bin that keeps false discoveries under `share`.

    This is the step-up rule of Benjamini and Hochberg on binned values, so the
    candidates are only counted: at most 61 bins for each of 4 x 8 strata.
    """
    tests = scanned.select(F.explode("candidates.test").alias("t")).select(_stratum(F.col("t")).alias("stratum"), _bin(F.col("t")).alias("bin"))
    counted = tests.groupBy("stratum", "bin").agg(F.count("*").alias("n"))
    best_first = Window.partitionBy("stratum").orderBy(F.desc("bin"))
    ranked = counted.select(
        "stratum", "bin", F.sum("n").over(best_first).alias("rank"), F.sum("n").over(Window.partitionBy("stratum")).alias("all")
    )
    return ranked.where(F.pow(F.lit(10.0), -F.col("bin") / 4) * F.col("all") / F.col("rank") <= share).groupBy("stratum").agg(F.min("bin").alias("cutoff"))


def _stratum(t: Column) -> Column:
    return F.concat_ws(":", t["encoding"], F.least(F.floor(F.log2(t["n"] / 20.0) * 2), F.lit(7)))


def _bin(t: Column) -> Column:
    return F.least(F.floor(-4 * F.log10(F.greatest(t["p_text"], F.lit(1e-300)))), F.lit(60)).cast("int")


def _scanned(docs: DataFrame, columns: list[str], text_col: str, false_share: float) -> DataFrame:
    """Every row's `columns` as the struct `row`, with its `spans`."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = stage_table(
        docs.select(F.struct(*columns).alias("row"), text.alias("text")).select(
            "row",
            F.concat(_spans(F.col("text"), ASSIGN, 0), _spans(F.col("text"), ACCESS, 1), _spans(F.col("text"), HEX, 2)).alias("known"),
            _candidates(F.col("text")).alias("candidates"),
        )
    )
    bounds = _cutoffs(scanned, false_share).collect()  # at most 32 rows
    cutoffs = F.create_map(*[F.lit(x) for r in bounds or [("", 999)] for x in r])
    fresh = lambda c: ~F.exists("known", lambda s: (s["start"] < c["span"]["end"]) & (c["span"]["start"] < s["end"]))
    passed = lambda c: c["test"]["random"] & (_bin(c["test"]) >= F.coalesce(F.try_element_at(cutoffs, _stratum(c["test"])), F.lit(999)))
    added = F.transform(F.filter("candidates", lambda c: fresh(c) & passed(c)), lambda c: c["span"])
    return scanned.select("row", F.array_sort(F.concat("known", added)).alias("spans"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = 0.01) -> DataFrame:
    """Find secrets in every text: `id_col` and `spans`, an array of (start, end, kind) sorted by start.

    Positions count code points, ends are exclusive, and kinds are positions in
    `KINDS`. A string found by its randomness is reported as `random` unless a
    pattern has already found part of it. At most about `false_share` of the
    random strings reported for an encoding and length are ordinary text. Null
    and empty texts have no spans. Each input row gives one output row, so
    repeated ids stay repeated.
    """
    return _scanned(docs, [id_col], text_col, false_share).select(F.col("row")[id_col].alias(id_col), "spans")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, by start and then kind, joined by commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]", false_share: float = 0.01) -> DataFrame:
    """Replace every secret by `mask`; overlapping spans become one mask. All columns and rows are kept.

    Each text is masked in its own row, so ids don't matter. A null text stays null.
    """
    text = F.col("row")[text_col]

    def step(seen: Column, s: Column) -> Column:
        fresh = s["start"] >= seen["at"]
        clean = F.substring(text, seen["at"] + 1, F.greatest(s["start"] - seen["at"], F.lit(0)))
        return F.struct(
            F.greatest(seen["at"], s["end"]).alias("at"),
            F.when(fresh, F.concat(seen["out"], clean, F.lit(mask))).otherwise(seen["out"]).alias("out"),
        )

    masked = F.aggregate(
        "spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))),
    )
    shown = F.when(F.size("spans") > 0, masked).otherwise(text)
    return _scanned(docs, docs.columns, text_col, false_share).select(
        *[(shown if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns]
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by known kind, a digest of the known spans, and all spans."""
    known = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )
