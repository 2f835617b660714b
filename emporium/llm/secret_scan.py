"""Find credentials in text, by their form and by the randomness of their characters.

Three fixed patterns give the base spans. Beside them, every long run of key
characters is put through a battery of randomness tests in the encoding that
its characters suggest: chi-squared uniformity over the alphabet, the runs test
and serial correlation. A run is reported when the battery does not reject a
random origin and when its symbols repeat too rarely for written text, the
latter with the false-discovery rate held per class of lengths.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: name: pattern, least length, and the pattern's group that has this length.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    "access": (r"AKIA[A-Z0-9]+", 20, 0),
    "hex": (r"[0-9a-f]{24,}", 24, 0),
}
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
#: Encodings from narrow to wide: pattern, and the symbols in order of value.
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = {
    r"^[0-9]+$": DIGITS,
    r"^[0-9a-f]+$": DIGITS + "abcdef",
    r"^[0-9A-F]+$": DIGITS + "ABCDEF",
    r"^[a-z]+$": LOWER,
    r"^[A-Z2-7]+=*$": LOWER.upper() + "234567",
    r"^[0-9a-z]+$": DIGITS + LOWER,
    r"^[0-9A-Z]+$": DIGITS + LOWER.upper(),
    r"": LOWER.upper() + LOWER + DIGITS + "+/",
}
#: How often two letters of a written text agree, in the languages where they agree least.
TEXT_COINCIDENCE = 0.065
#: Steps in which the logarithm of a probability is counted, and the last one.
STEP, LAST = 0.1, 400


def match_spans(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches: array of (start, end, value), in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    empty = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")
    state = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    pairs = F.arrays_zip(found.alias("value"), F.slice(gaps, 1, F.size(found)).alias("gap"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, state, step)["spans"]).otherwise(empty)


def base_spans(text: Column, kind: str) -> Column:
    """Spans of one fixed pattern; matches whose value is too short are dropped."""
    pattern, least, group = PATTERNS[kind]
    value = (lambda s: F.regexp_extract(s["value"], pattern, group)) if group else (lambda s: s["value"])
    kept = F.filter(match_spans(text, pattern), lambda s: F.length(value(s)) >= least)
    return F.transform(kept, lambda s: F.struct(s["start"], s["end"]))


def upper_tail(z: Column) -> Column:
    """Probability that a normal variable exceeds z (Abramowitz and Stegun 26.2.17)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-z * z / 2) * 0.3989422804014327 * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _named(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def battery(value: Column) -> Column:
    """The randomness tests on one string: struct of ``random_p`` and ``text_p``.

    ``random_p`` combines the three tests' probabilities under a uniform random
    origin. ``text_p`` is the probability that structured text would repeat its
    symbols as rarely as this string does; it shrinks as random strings grow.
    """
    plain = F.translate(F.regexp_replace(value, "=+$", ""), "-_", "+/")
    *narrow, widest = ENCODINGS.items()
    symbols = F.lit(widest[1])
    for pattern, alphabet in reversed(narrow):
        symbols = F.when(value.rlike(pattern), F.lit(alphabet)).otherwise(symbols)
    return _named(F.struct(plain.alias("value"), symbols.alias("symbols")), _tests)


def _tests(given: Column) -> Column:
    value, symbols = given["value"], given["symbols"]
    n, size = F.length(value).cast("double"), F.length(symbols).cast("double")

    # Chi-squared: the alphabet's symbols are equally frequent.
    squares = F.aggregate(
        F.split(symbols, ""),
        F.lit(0.0),
        lambda total, s: total + F.pow(n - F.length(F.replace(value, s, F.lit(""))), F.lit(2.0)),
    )

    # Runs: neighbours change between the alphabet's halves half the time.
    half = (size / 2).cast("int")
    sides = F.concat(F.repeat(F.lit("0"), half), F.repeat(F.lit("1"), half))
    bits = F.call_function("translate", value, symbols, sides)
    turns = sum((n - F.length(F.replace(bits, F.lit(turn), F.lit("")))) / 2 for turn in ("01", "10"))

    # Serial correlation: a symbol's value says nothing about the next one's.
    values = F.transform(F.split(value, ""), lambda c: F.position(c, symbols) - (size + 1) / 2)
    rest = (n - 1).cast("int")
    products = _named(values, lambda v: F.zip_with(F.slice(v, 1, rest), F.slice(v, 2, rest), lambda a, b: a * b))
    serial = F.aggregate(products, F.lit(0.0), lambda total, x: total + x) / ((size * size - 1) / 12)

    def decide(seen: Column) -> Column:
        chi = size / n * seen["squares"] - n
        uneven = upper_tail((chi - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n))
        run = 2 * upper_tail(F.abs(seen["turns"] - (n - 1) / 2) / (F.sqrt(n - 1) / 2))
        lag = 2 * upper_tail(F.abs(seen["serial"]) / F.sqrt(n - 1))
        # Structured numbers agree at least twice as often as random digits.
        agree = F.when(size >= 26, F.lit(TEXT_COINCIDENCE)).otherwise(2 / size)
        pairs = n * (n - 1) / 2
        fewer = (pairs * agree - (seen["squares"] - n) / 2) / F.sqrt(pairs * agree * (1 - agree))
        return F.struct(F.least(F.lit(1.0), 3 * F.least(uneven, run, lag)).alias("random_p"), upper_tail(fewer).alias("text_p"))

    return _named(F.struct(squares.alias("squares"), turns.alias("turns"), serial.alias("serial")), decide)


def _length_class(length: Column) -> Column:
    return F.floor(2 * F.log2(length)).cast("int")


def tested_runs(text: Column) -> Column:
    """Long runs of key characters: array of (start, end, length_class, evidence, random_p)."""

    def test(span: Column) -> Column:
        return _named(
            battery(span["value"]),
            lambda p: F.struct(
                span["start"],
                span["end"],
                _length_class(span["end"] - span["start"]).alias("length_class"),
                F.floor(F.least(F.lit(LAST), -F.log(F.greatest(p["text_p"], F.lit(1e-300))) / STEP)).cast("int").alias("evidence"),
                p["random_p"].alias("random_p"),
            ),
        )

    return F.transform(match_spans(text, CANDIDATE), test)


def evidence_needed(docs: DataFrame, false_share: float = 0.01) -> dict[int, int]:
    """Per length class, the evidence from which at most ``false_share`` of the reported runs are text.

    The Benjamini-Hochberg rule over all runs of all documents. Runs are first
    counted per class and step of evidence, so what reaches the driver is one
    row per class, however large the corpus.
    """
    runs = docs.select(F.explode(tested_runs(F.col("text"))).alias("run")).select("run.*")
    steps = runs.groupBy("length_class", "evidence").agg(F.count("*").alias("runs"))
    of_class = Window.partitionBy("length_class")
    above = of_class.orderBy(F.desc("evidence"))
    ranked = steps.select(
        "length_class", "evidence", F.sum("runs").over(above).alias("reported"), F.sum("runs").over(of_class).alias("all_runs")
    )
    holds = F.exp(-F.col("evidence") * STEP) * F.col("all_runs") <= false_share * F.col("reported")
    needed = ranked.filter(holds).groupBy("length_class").agg(F.min("evidence").alias("evidence"))
    return {row.length_class: row.evidence for row in needed.collect()}


def find_secrets(docs: DataFrame, false_share: float = 0.01, random_level: float = 0.001) -> DataFrame:
    """``docs`` with ``secrets``: array of (start, kind_order, end, kind), sorted; code points, end exclusive.

    Kinds are ``assign``, ``access``, ``hex`` (the fixed patterns) and ``random``
    (runs found by the randomness tests). NULL text has no spans. A column named
    ``secrets`` is replaced. ``docs`` is read twice: once for the evidence needed.
    """
    needed = evidence_needed(docs, false_share)
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = {kind: base_spans(text, kind) for kind in PATTERNS}
    if needed:
        levels = F.create_map(*[F.lit(x) for pair in needed.items() for x in pair])

        def passes(run: Column) -> Column:
            enough = run["evidence"] >= levels[run["length_class"]]
            return F.coalesce(enough, F.lit(False)) & (run["random_p"] >= random_level)

        kinds["random"] = F.filter(tested_runs(text), passes)

    def labelled(order: int, kind: str) -> Column:
        return F.transform(
            kinds[kind],
            lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("kind_order"), s["end"].alias("end"), F.lit(kind).alias("kind")),
        )

    return docs.withColumn("secrets", F.array_sort(F.concat(*[labelled(i, kind) for i, kind in enumerate(kinds)])))


def redacted(text: Column, secrets: Column) -> Column:
    """``text`` with each secret replaced by ``[secret]``; overlapping secrets become one."""
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substr(text, acc["at"] + 1, s["start"] - acc["at"])
        parts = F.when(s["start"] >= acc["at"], F.concat(acc["parts"], F.array(gap, F.lit("[secret]")))).otherwise(acc["parts"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), parts.alias("parts"))

    def join(acc: Column) -> Column:
        return F.concat(F.array_join(acc["parts"], ""), F.substr(text, acc["at"] + 1))

    return F.when(F.size(secrets) > 0, F.aggregate(secrets, state, step, join)).otherwise(text)
