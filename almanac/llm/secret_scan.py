"""Secrets in texts: known shapes, and strings that a battery of tests can't tell from random ones.

Three shapes always count: values assigned to a telling name, cloud access keys and long hex strings.
Beyond them, every long run of letters and digits is put to the test.  Its encoding is inferred from its
characters.  If it is a key, each character is a uniform draw from that alphabet, and six tests look for
departures: a chi-squared test of the characters' counts, a runs test of upper and lower halves, the
correlation of neighbours, and whether digits, capitals or small letters are too few, as in words and names.
The smallest of the six chances, times six, is the string's.

A corpus holds so many strings that some real keys look orderly by chance.  Strings are therefore rejected
under false-discovery control: of those taken for ordinary text, at most ``FALSE_SHARE`` are expected to be
random.  Lengths are controlled separately, each doubling by itself, because short strings are many and
tell little, and would otherwise set the bar for long ones.  What isn't rejected is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.tables import written

# Kinds in their order; the last is found by the tests.
KINDS = ("assign", "access", "hex", "random")
FALSE_SHARE = 0.05
MIN_VALUE = 6

_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = r"(AKIA[A-Z0-9]{16,})"
_HEX = r"(?<![0-9a-f])([0-9a-f]{24,})"
_LONG = r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{16,})"

# Alphabets by what a string's characters allow, the smallest first.
_ALPHABETS = (
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+$", "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("^[0-9A-Za-z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("^[0-9A-Za-z+/]+$", "+/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("", "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz"),
)
_SPAN = "struct<start:int,kind:int,end:int,value:string>"
_BINS_PER_DECADE = 50


def _spans(df: DataFrame, kind: int, pattern: str, group: int, least: int = 0) -> DataFrame:
    """Adds column ``__kind<n>``: the matches of ``pattern`` whose ``group`` has ``least`` characters.

    Spark returns matches without their places, so these are summed up from the text between them.
    """
    text, found = F.col("__text"), F.col("__text").rlike(pattern)
    none = F.array().cast("array<string>")
    df = df.withColumns({
        "__between": F.when(found, F.split(text, pattern, -1)).otherwise(none),
        "__match": F.when(found, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none),
        "__value": F.when(found, F.regexp_extract_all(text, F.lit(pattern), F.lit(group))).otherwise(none),
    })
    start, end = "s.at + length(m.__between)", "s.at + length(m.__between) + length(m.__match)"
    span = f"named_struct('start', {start}, 'kind', {kind}, 'end', {end}, 'value', m.__value)"
    return df.withColumn(f"__kind{kind}", F.expr(
        f"aggregate(arrays_zip(__between, __match, __value), named_struct('at', 0, 'spans', CAST(array() AS array<{_SPAN}>)), "
        f"(s, m) -> named_struct('at', {end}, 'spans', IF(length(m.__value) >= {least}, concat(s.spans, array({span})), s.spans)), "
        "s -> s.spans)")).drop("__between", "__match", "__value")


def _upper_tail(z: str) -> str:
    """SQL of the chance that a standard normal value lies farther out than ``z`` on either side."""
    # Logistic approximation of the normal distribution, within 0.00014.
    return f"2 / (1 + exp(0.07056 * pow(abs({z}), 3) + 1.5976 * abs({z})))"


def _too_few(kind: str) -> str:
    """SQL of a bound on the chance that a random string has so few characters of a kind."""
    held, all_of_kind = (f"length(regexp_replace({text}, '[^{kind}]', ''))" for text in ("s.t.value", "s.letters"))
    # Chernoff's bound, exact where there are none; the logarithm of zero is null.
    return (f"transform(array(named_struct('x', {held}, 'p', {all_of_kind} / length(s.letters))), c -> "
            "IF(c.x >= s.n * c.p, 1D, exp(-coalesce(c.x * ln(c.x / (s.n * c.p)), 0D) "
            "- (s.n - c.x) * ln((s.n - c.x) / (s.n * (1 - c.p))))))[0]")


def chance_if_random(strings: str) -> Column:
    """For an array of spans, the same spans with ``chance``: how likely a random string is as orderly.

    ``strings`` names the column.  Every step below turns one array into the next.
    """
    alphabet = "CASE " + " ".join(f"WHEN t.value RLIKE '{p}' THEN '{a}'" for p, a in _ALPHABETS[:-1]) + f" ELSE '{_ALPHABETS[-1][1]}' END"
    # Numbers are doubles: the squares of what a long string adds up to are beyond integers.
    coded = f"transform({strings}, t -> named_struct('t', t, 'n', CAST(length(t.value) AS double), 'letters', {alphabet}))"
    coded = (f"transform({coded}, s -> named_struct('t', s.t, 'n', s.n, 'k', length(s.letters), "
             f"'few', least({', '.join(map(_too_few, ('0-9', 'A-Z', 'a-z')))}), "
             "'v', transform(filter(split(s.t.value, ''), c -> c <> ''), c -> instr(s.letters, c) - 1)))")
    total = "aggregate({0}, CAST(0 AS double), (a, x) -> a + x)"
    pairs = "zip_with(slice(s.v, 1, size(s.v) - 1), slice(s.v, 2, size(s.v) - 1), (x, y) -> CAST({0} AS double))"
    high = "2 * {0} >= s.k"
    sums = (
        f"transform({coded}, s -> named_struct('t', s.t, 'n', s.n, 'k', s.k, 'few', s.few, "
        f"'same', {total.format('transform(sequence(0, s.k - 1), c -> CAST(pow(size(filter(s.v, x -> x = c)), 2) AS double))')}, "
        f"'high', CAST(size(filter(s.v, x -> {high.format('x')})) AS double), "
        f"'turns', {total.format(pairs.format('IF((' + high.format('x') + ') <> (' + high.format('y') + '), 1, 0)'))}, "
        f"'sum', {total.format('transform(s.v, x -> CAST(x AS double))')}, "
        f"'squares', {total.format('transform(s.v, x -> CAST(x * x AS double))')}, "
        f"'products', {total.format(pairs.format('x * y'))}, 'first', s.v[0], 'last', s.v[size(s.v) - 1]))")
    uniform = "(s.k * s.same / s.n - s.n - (s.k - 1)) / sqrt(2 * (s.k - 1) * (s.n - 1) / s.n)"
    mean = "(2 * s.high * (s.n - s.high) / s.n)"
    runs = f"coalesce((s.turns - {mean}) / nullif(sqrt({mean} * ({mean} - 1) / (s.n - 1)), 0), 9)"
    middle, spread = "(s.sum / s.n)", "(s.squares - s.sum * s.sum / s.n)"
    serial = (f"coalesce((s.products - {middle} * (2 * s.sum - s.first - s.last) + (s.n - 1) * {middle} * {middle}) "
              f"/ nullif({spread}, 0) * sqrt(s.n) + 1 / sqrt(s.n), 9)")
    least = f"least({', '.join(_upper_tail(z) for z in (uniform, runs, serial))}, s.few)"
    return F.expr(f"transform({sums}, s -> named_struct('start', s.t.start, 'end', s.t.end, "
                  f"'length_class', CAST(floor(log2(s.n)) AS int), 'chance', least(6 * {least}, 1D)))")


def rejection_limits(chances: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, float]:
    """For each length class the chance up to which strings are rejected as not random.

    ``chances`` has length_class and chance.  Chances are counted in narrow bins and taken at a bin's upper
    edge, so limits err towards keeping strings; there are as many limits as doublings of length.
    """
    step = F.ceil(F.log10(F.greatest("chance", F.lit(1e-30))) * _BINS_PER_DECADE)
    bins = chances.groupBy("length_class", step.alias("bin")).agg(F.count("*").alias("strings"))
    ranked = bins.selectExpr(
        "length_class", f"pow(10, bin / {_BINS_PER_DECADE}D) AS edge",
        "sum(strings) OVER (PARTITION BY length_class ORDER BY bin) AS so_far",
        "sum(strings) OVER (PARTITION BY length_class) AS all")
    limits = ranked.filter(F.col("edge") <= false_share * F.col("so_far") / F.col("all"))
    return {row[0]: row[1] for row in limits.groupBy("length_class").agg(F.max("edge")).collect()}


def secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", false_share: float = FALSE_SHARE) -> DataFrame:
    """Per row of ``docs``: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    ``spans`` lists kind:start:end in characters, the end excluded, by start and kind.  ``base_sha256`` is the
    digest of that list without random strings.  Those within a known shape aren't listed again.  Null
    counts as an empty text, which has no span; rows that repeat an id are scanned each on their own.
    """
    scanned = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    for kind, (pattern, group, least) in enumerate(((_ASSIGN, 2, MIN_VALUE), (_ACCESS, 1, 0), (_HEX, 1, 0), (_LONG, 1, 0))):
        scanned = _spans(scanned, kind, pattern, group, least)
    base = F.array_sort(F.concat("__kind0", "__kind1", "__kind2"))
    strings = scanned.select("doc_id", base.alias("base"), F.col("__kind3").alias("long")).withColumn("long", F.expr(
        "filter(long, t -> t.value RLIKE '[A-Za-z]' "
        "AND NOT exists(base, b -> b.start < t.end AND t.start < b.end))"))
    found = written(strings.select(
        "doc_id", F.expr("transform(base, b -> named_struct('start', b.start, 'kind', b.kind, 'end', b.end))").alias("base"),
        chance_if_random("long").alias("tested")), "secrets")
    limits = rejection_limits(found.select(F.explode("tested").alias("t")).select("t.length_class", "t.chance"), false_share)
    limit = "CASE t.length_class " + " ".join(f"WHEN {n} THEN {edge!r}D" for n, edge in limits.items()) + " ELSE 0D END" if limits else "0D"
    kept = F.expr(f"transform(filter(tested, t -> t.chance > {limit}), t -> named_struct('start', t.start, 'kind', 3, 'end', t.end))")

    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    counts = [F.expr(f"CAST(size(filter(base, s -> s.kind = {n})) AS bigint) AS n_{KINDS[n]}") for n in range(3)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("base", kept))).alias("spans"))
