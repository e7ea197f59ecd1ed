"""Find secrets in text with DataFrame functions only.

Three patterns find assigned values, access key ids and long hexadecimal
strings. A battery of randomness tests then judges other long unbroken strings:
uniform use of the alphabet (chi-squared) and of its digits, runs above and below
its middle, and correlation of neighbouring symbols, each for the narrowest encoding
that the string fits. As a secret may stand in a path or behind a prefix, every run of one
alphabet in such a string is judged by itself. Strings that pass are reported where their encoding and length class
holds few false discoveries over the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.storage import checkpoint

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
# Alphabets of secrets. A candidate may mix them, as a URL's path with a token does.
RUNS = ("[A-Za-z0-9]{20,}", "[A-Za-z0-9+]{20,}", "[A-Za-z0-9+/]{20,}", "[A-Za-z0-9_-]{20,}")
KINDS = ("assign", "access", "hex", "random")

# Encodings that a string may fit, the narrowest first: name, pattern, symbols in order.
ENCODINGS = (
    ("decimal", "^[0-9]+$", "0123456789"),
    ("hex", "^[0-9a-f]+$", "0123456789abcdef"),
    ("upper hex", "^[0-9A-F]+$", "0123456789ABCDEF"),
    ("base32", "^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("lower case and digits", "^[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789"),
    ("upper case and digits", "^[A-Z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"),
    ("letters and digits", "^[A-Za-z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    ("base64", "^[A-Za-z0-9+/]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    ("base64url", "^[A-Za-z0-9_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
)
# Chances that a random string's statistic lies above the limit beside it (chi-squared, four degrees of freedom).
LIMITS = ((0.01, 13.277), (0.05, 9.488), (0.1, 7.779), (0.2, 5.989), (0.3, 4.878), (0.4, 4.045))
SPANS = "array<struct<start:int,kind_no:int,end:int,value:string>>"
BLOCK = 1024


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each of the integers ``values`` combined with all before it.

    Appending copies an array, so n values are gone through in blocks of about
    the square root of n.
    """

    def naive(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<int>"), lambda done, x: F.concat(
            done, F.array(F.coalesce(combine(F.get(done, F.size(done) - 1), x), x))))

    def blockwise(values: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(values))).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.size(values), width), lambda i: naive(F.slice(values, i, width)))
        return let(blocks, lambda blocks: let(
            naive(F.transform(blocks, lambda block: F.element_at(block, -1))),
            lambda totals: F.flatten(F.transform(blocks, lambda block, i: let(F.get(totals, i - 1), lambda before:
                F.transform(block, lambda x: F.coalesce(combine(before, x), x)))))))

    return let(values, lambda values: F.when(F.size(values) > 0, blockwise(values)).otherwise(values))


def located(text: Column, pattern: str, kind_no: int) -> Column:
    """Spans of all matches of ``pattern``, in code points, end exclusive."""

    def spans(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        ends = running(F.zip_with(gaps, found, lambda gap, value: F.char_length(gap) + F.char_length(value)),
                       lambda before, x: before + x)
        return F.zip_with(found, ends, lambda value, end: F.struct(
            (end - F.char_length(value)).alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"),
            value.alias("value"))).cast(SPANS)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, spans(found)).otherwise(F.array().cast(SPANS)))


def runs(candidates: Column) -> Column:
    """Every longest run of one of the alphabets ``RUNS`` within the candidates, each once."""

    def within(span: Column) -> Column:
        found = F.sort_array(F.concat(*[located(span["value"], pattern, 3) for pattern in RUNS]))
        once = let(found, lambda found: F.filter(found, lambda x, i: F.coalesce(
            (x["start"] != F.get(found, i - 1)["start"]) | (x["end"] != F.get(found, i - 1)["end"]), F.lit(True))))
        return F.transform(once, lambda x: F.struct(
            (span["start"] + x["start"]).alias("start"), x["kind_no"].alias("kind_no"),
            (span["start"] + x["end"]).alias("end"), x["value"].alias("value")))

    return F.flatten(F.transform(candidates, within))


def untouched(spans: Column, others: Column) -> Column:
    """Those of ``spans`` (of the last kind) that overlap none of ``others`` (of other kinds)."""
    random = len(KINDS) - 1
    other = lambda x, value: F.when(x["kind_no"] != random, value)

    def sweep(line: Column) -> Column:
        ended = running(F.transform(line, lambda x: F.coalesce(other(x, x["end"]), F.lit(0))), F.greatest)
        begins = F.reverse(running(F.reverse(F.transform(line, lambda x: F.coalesce(
            other(x, x["start"]), F.lit(2**31 - 1)))), F.least))
        return let(ended, lambda ended: let(begins, lambda begins: F.filter(line, lambda x, i: (
            x["kind_no"] == random) & (F.get(ended, i) <= x["start"]) & (F.get(begins, i) >= x["end"]))))

    return let(spans, lambda spans: F.when((F.size(spans) > 0) & (F.size(others) > 0), let(
        F.sort_array(F.concat(spans, others)), sweep)).otherwise(spans))


def united(spans: Column) -> Column:
    """``spans`` (start and end) in order, with one span in place of those that overlap."""
    ends = F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))
    return let(F.sort_array(ends), lambda line: let(
        running(F.transform(line, lambda x: x["end"]), F.greatest), lambda reach: F.zip_with(
            F.filter(F.transform(line, lambda x: x["start"]),
                     lambda start, i: F.coalesce(start >= F.get(reach, i - 1), F.lit(True))),
            F.filter(reach, lambda end, i: F.coalesce(F.get(line, i + 1)["start"] >= end, F.lit(True))),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")))))


def randomness(value: Column, symbols: Column) -> Column:
    """How far ``value`` is from being uniformly random over ``symbols``.

    The sum of four squared scores, each about normal for random strings: uneven
    use of the symbols, share of digits, runs in one half of the alphabet, and
    correlation of neighbours. Every score takes time in proportion to the string.
    """
    k, n = F.char_length(symbols), F.char_length(value)
    count = lambda text, part: (F.char_length(text) - F.char_length(F.replace(text, part, F.lit("")))) / F.char_length(part)
    digits = lambda text: F.char_length(text) - F.char_length(F.translate(text, "0123456789", ""))
    squares = F.aggregate(F.split(symbols, ""), F.lit(0.0), lambda total, x: total + F.pow(count(value, x), F.lit(2)))
    uniform = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    share = digits(symbols) / k
    numeric = (digits(value) - n * share) / F.sqrt(n * share * (1 - share))
    halves = F.call_function("translate", value, symbols, F.concat(
        F.repeat(F.lit("a"), (k / 2).cast("int")), F.repeat(F.lit("b"), (k / 2).cast("int"))))
    turns = let(halves, lambda halves: count(halves, F.lit("ab")) + count(halves, F.lit("ba")))
    runs = (turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    middle, variance = (k - 1) / 2, (k * k - 1) / 12
    codes = F.transform(F.split(value, ""), lambda x: F.instr(symbols, x) - 1 - middle)
    products = let(codes, lambda codes: F.zip_with(F.slice(codes, 1, n - 1), F.slice(codes, 2, n - 1), lambda a, b: a * b))
    serial = F.aggregate(products, F.lit(0.0), lambda total, x: total + x) / variance / F.sqrt(n - 1)
    return sum((let(score, lambda x: x * x) for score in (numeric, runs, serial)), let(uniform, lambda x: x * x))


def tested(spans: Column) -> Column:
    """Candidates with their encoding, length class (half doublings) and distance from randomness.

    Pure digits (card, phone and order numbers) are left out.
    """

    def fit(span: Column) -> Column:
        encoding = F.lit(None).cast("int")
        for no, (_, pattern, _) in reversed(list(enumerate(ENCODINGS))):
            encoding = F.when(F.rlike(span["value"], F.lit(pattern)), no).otherwise(encoding)
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), span["value"].alias("value"),
                        encoding.alias("encoding"))

    def judge(span: Column) -> Column:
        symbols = F.get(F.array(*[F.lit(symbols) for _, _, symbols in ENCODINGS]), span["encoding"])
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), span["encoding"].alias("encoding"),
                        F.floor(F.log2(span["end"] - span["start"]) * 2).cast("int").alias("length_class"),
                        let(symbols, lambda symbols: randomness(span["value"], symbols)).alias("distance"))

    return F.transform(F.filter(F.transform(spans, fit), lambda x: x["encoding"] > 0), judge)


def acceptance(candidates: DataFrame, false_rate: float) -> DataFrame:
    """The greatest distance from randomness to accept for each encoding and length class.

    Ordinary strings lie far from randomness and get rarer towards it. So those
    below a limit are at most as many as those between the limit and its double,
    less the random strings expected there. A limit holds if that number and
    one more make up at most the share ``false_rate`` of all strings below it. A class with few
    strings near randomness is judged together with its neighbours in length, then with
    its whole encoding, then with all strings. No string is accepted on its own.
    """
    needed = math.ceil(2 / false_rate)
    classes = candidates.groupBy("encoding", "length_class").agg(*[
        F.count_if((F.col("distance") >= low * limit) & (F.col("distance") < (low + 1) * limit)).alias(f"{name}{i}")
        for i, (_, limit) in enumerate(LIMITS) for low, name in enumerate(("below", "beyond"))])
    own = Window.partitionBy("encoding").orderBy("length_class")
    pools = [own.rangeBetween(0, 0), own.rangeBetween(-1, 1), Window.partitionBy("encoding"), Window.partitionBy(F.lit(0))]

    def decided(pool) -> Column:
        limit = F.lit(0.0)
        for i, (chance, value) in reversed(list(enumerate(LIMITS))):
            below, beyond = F.sum(f"below{i}").over(pool), F.sum(f"beyond{i}").over(pool)
            ordinary = F.greatest(beyond - below * chance / (1 - chance), F.lit(0)) + 1
            limit = F.when(ordinary <= false_rate * below, value).otherwise(limit)
        return limit

    limit = decided(pools[-1])
    for pool in reversed(pools[:-1]):
        limit = F.when(F.sum("below0").over(pool) >= needed, decided(pool)).otherwise(limit)
    return classes.select("encoding", "length_class", limit.alias("limit"))


def find_secrets(documents: DataFrame, false_rate: float = 0.1, keep_text: bool = True) -> DataFrame:
    """All columns of ``documents`` with ``secret_spans``, sorted by start, then kind.

    A span has ``start``, ``kind_no`` (its place in ``KINDS``) and ``end``, in
    code points. Spans of different patterns may overlap; a random string is
    reported only where no other span touches it, and overlapping random strings
    as one. A null text has no spans.
    Texts are gone through whole, whatever their length. An input column named
    ``secret_spans`` is replaced. The table of limits has at most one row for
    each encoding and half doubling of length. Without ``keep_text`` the column
    ``text`` is dropped, which saves writing all texts between the two passes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = lambda x, kind: F.struct(x["start"].alias("start"), kind.alias("kind_no"), x["end"].alias("end"))
    value_size = lambda x: F.char_length(F.regexp_extract(x["value"], ASSIGN, 1))
    found = documents.withColumn("_found", F.concat(
        F.filter(located(text, ASSIGN, 0), lambda x: value_size(x) >= 6),
        F.filter(located(text, ACCESS, 1), lambda x: x["end"] - x["start"] >= 20), located(text, HEX, 2)))
    found = found.withColumn("_random", tested(untouched(runs(located(text, CANDIDATE, 3)), F.col("_found"))))
    found = found.withColumn("_base", F.transform("_found", lambda x: plain(x, x["kind_no"])))
    found = checkpoint(found.drop("secret_spans", "_found", *([] if keep_text else ["text"])))
    limits = acceptance(found.select(F.inline("_random")), false_rate)
    limits = limits.agg(F.map_from_entries(F.collect_list(F.struct(
        F.struct("encoding", "length_class"), "limit"))).alias("_limits"))
    passed = F.filter("_random", lambda x: x["distance"] < F.element_at(
        F.col("_limits"), F.struct(x["encoding"], x["length_class"])))
    return (found.crossJoin(F.broadcast(limits))
            .withColumn("secret_spans", F.sort_array(F.concat(
                "_base", F.transform(united(passed), lambda x: plain(x, F.lit(3))))))
            .drop("_base", "_random", "_limits"))


def redact(found: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``found`` with every span in ``text`` replaced by ``mask``; overlapping spans get one.

    Texts are cut into blocks first, so that reaching a span doesn't mean walking
    through the text from its start.
    """

    def masked(blocks: Column, spans: Column) -> Column:
        def piece(start: Column, end: Column) -> Column:
            first, last = F.floor(start / BLOCK).cast("int"), F.floor((end - 1) / BLOCK).cast("int")
            return F.when(end > start, F.substr(F.array_join(F.slice(blocks, first + 1, last - first + 1), ""),
                                                start % BLOCK + 1, end - start)).otherwise("")

        before = lambda i: F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
        return F.concat(F.array_join(F.transform(spans, lambda x, i: F.concat(piece(before(i), x["start"]), F.lit(mask))), ""),
                        piece(before(F.size(spans)), F.char_length("text")))

    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return found.withColumn("text", F.when(F.size("secret_spans") > 0, let(blocks, lambda blocks: let(
        united(F.col("secret_spans")), lambda spans: masked(blocks, spans)))).otherwise(F.col("text")))
