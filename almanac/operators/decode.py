"""Layout-driven decoding of fixed-width lines into typed columns.

Decoding is a few narrow projections of built-in expressions (slice, trim, regex check, exact
decimal cast, rounding) and needs no shuffle.  Every decoded frame carries a ``malformed`` flag and the
name of the first offending field in ``problem``; callers decide whether a malformed line loses its
file, is quarantined, or stops the job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions import numbers as N
from almanac.functions.text import TRIM_CHARACTERS, control_trim, slice_text
from almanac.operators.layouts import DATE_COLUMNS, INCH, INT, MMHG, NOTE, NUMBER, TEXT, Field, Layout

SHORT_LINE = "short_line"


def field_text(value: Column, fld: Field) -> Column:
    """The trimmed slice of a field (null when the slice starts past the end of the line)."""
    return control_trim(slice_text(value, fld.start, fld.end))


def field_value(text: Column, rule: str) -> tuple[Column, Column]:
    """Typed value and a non-null 'bad' flag for a field's trimmed text under its rule."""
    if rule == INT:
        parsed = N.parse_integer(text)
        return parsed, parsed.isNull()
    number = N.parse_decimal(text)
    missing = F.coalesce(N.is_missing(text), F.lit(False))
    if rule == TEXT:
        blank = text.isNull() | (text == F.lit(""))
        bad = number.isNull() & ~missing & ~blank
    elif rule in (NUMBER, INCH, MMHG):
        bad = number.isNull() & ~missing
    else:
        raise ValueError(f"unknown field rule {rule!r}")
    if rule == INCH:
        converted = N.tenth_inch_to_hpa(number)
    elif rule == MMHG:
        converted = N.mmhg_to_hpa(number)
    else:
        converted = N.round_half_up(number)
    return N.as_double(converted), bad


def text_value(text: Column, fld: Field, kind: str) -> Column:
    """A field rendered in the legacy text format (``as_text`` mode).

    Temperature date parts stay integers; pressure date parts and pass-through readings keep
    their trimmed text; parsed readings become two-decimal text, with 'NaN' kept as written.
    """
    if fld.rule == INT:
        return N.parse_integer(text) if kind == "temperature" else F.coalesce(text, F.lit(""))
    if fld.rule == TEXT:
        return F.coalesce(text, F.lit(""))
    number = N.parse_decimal(text)
    if fld.rule == INCH:
        number = N.tenth_inch_to_hpa(number)
    elif fld.rule == MMHG:
        number = N.mmhg_to_hpa(number)
    else:
        number = N.round_half_up(number)
    return F.when(N.is_missing(text), F.lit(N.MISSING_TOKEN)).otherwise(number.cast("decimal(38,2)").cast("string"))


def layout_expressions(value: Column, lay: Layout, as_text: bool = False) -> tuple[dict[str, Column], Column, Column]:
    """Per-column value expressions, the malformed flag and the problem label for one layout."""
    values: dict[str, Column] = {}
    problems: list[Column] = []
    short = F.length(value) < F.lit(lay.min_length)
    problems.append(F.when(short, F.lit(SHORT_LINE)))
    for fld in lay.fields:
        text = field_text(value, fld)
        typed, bad = field_value(text, fld.rule)
        values[fld.name] = text_value(text, fld, lay.kind) if as_text else typed
        problems.append(F.when(bad, F.lit(fld.name)))
    problem = F.coalesce(*problems)
    return values, problem.isNotNull(), problem


def decode(lines: DataFrame, lay: Layout, keep: Iterable[str] = (), value_col: str = "value",
           as_text: bool = False) -> DataFrame:
    """Decode lines of a single layout: ``keep`` columns, the layout's columns, ``malformed``, ``problem``.

    ``as_text`` returns the values in the legacy text format (see ``text_value``)
    instead of typed columns; the malformed flag is the same in both modes.
    """
    values, malformed, problem = layout_expressions(F.col(value_col), lay, as_text)
    return lines.select(
        *[F.col(c) for c in keep],
        *[expr.alias(name) for name, expr in values.items()],
        malformed.alias("malformed"),
        problem.alias("problem"),
    )


_OPEN_END = 1 << 30
# Shorter texts have no room for more decimals than the working type keeps.
_SPARE_LENGTH = 14
_PLAIN_READING = r"[+-]?(?:[0-9]{1,12}(?:\.[0-9]{1,2})?|\.[0-9]{1,2})"
_PLAIN_TEXTS = {INT: "[+-]?[0-9]{1,9}", TEXT: f"(?:NaN|{_PLAIN_READING})?",
                **dict.fromkeys((NUMBER, INCH, MMHG), f"(?:NaN|{_PLAIN_READING})")}
_NEVER = "(?!)"


def _aligned(fld: Field) -> str:
    """A pattern of fields whose number ends where they do; a reading's decimal point is found at its place."""
    if fld.rule == INT:
        if fld.end is None:
            return _NEVER
        width = fld.end - fld.start
        return "(?:" + "|".join(f" {{{width - n}}}[0-9]{{{n}}}" for n in range(1, min(width, 9) + 1)) + ")"
    number = r" *+[+-]?+[0-9]{0,12}+\."
    if fld.end is None:
        return number + r"[0-9]{1,2}\z"
    places = [(fld.end - fld.start - n - 1, n) for n in (1, 2) if fld.end - fld.start > n]
    return "(?:" + "|".join(rf"(?=[^.]{{{at}}}\.){number}[0-9]{{{n}}}" for at, n in places) + ")" if places else _NEVER


def plain_line(lay: Layout) -> str:
    """A pattern of lines that hold, in every field, a short number padded with spaces, or what else its rule permits.

    Such lines are well formed, and a cast of each slice gives its value.  Layouts with notes or overlapping fields have
    no plain lines.  Most lines have all their numbers aligned to the right; these are tried first, as they are matched
    without looking back from every field's end to the start of the line.
    """
    aligned, padded, at = "", "", 0
    for fld in sorted(lay.fields, key=lambda f: f.start):
        if fld.rule not in _PLAIN_TEXTS or at is None or fld.start < at:
            return _NEVER
        at, gap = fld.end, fld.start - at
        end = r"\z" if at is None else f"(?<=^.{{{at}}})"
        aligned += f".{{{gap}}}{_aligned(fld)}"
        padded += f".{{{gap}}} *{_PLAIN_TEXTS[fld.rule]} *{end}"
    return f"(?s)^(?=.{{{lay.min_length}}})(?:{aligned}|{padded})"


def _sql_case(layout_col: str, layouts: list[Layout], pick, quote: bool = False) -> str | None:
    """SQL CASE over the row's layout returning ``pick(layout)`` (skipped when None)."""
    branches = []
    for lay in layouts:
        value = pick(lay)
        if value is None:
            continue
        literal = f"'{value}'" if quote else str(value)
        branches.append(f"WHEN '{lay.name}' THEN {literal}")
    return f"CASE {layout_col} {' '.join(branches)} END" if branches else None


def _sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly (every character escaped)."""
    return "'" + "".join(f"\\u{ord(c):04x}" for c in text) + "'"


def _converted(rule: str, number: str) -> str:
    """SQL for a reading's exact ``number``, converted and rounded under its rule."""
    if rule == INCH:
        return f"round({number} * {N.TENTH_INCH_HPA}BD, 2)"
    if rule == MMHG:
        product = f"{number} * {N.MMHG_HPA}BD"
        return f"CASE WHEN {product} >= 0 THEN ceil({product}, 2) ELSE floor({product}, 2) END"
    return f"round({number}, 2)"


def _plain_value(fld: Field) -> str:
    """SQL for the value of a field of a plain line."""
    text = f"substr(_line, {fld.start + 1}, {_OPEN_END if fld.end is None else fld.end - fld.start})"
    if fld.rule == INT:
        return f"try_cast({text} AS INT)"
    if fld.rule in (INCH, MMHG):
        return f"CAST({_converted(fld.rule, f'try_cast({text} AS {N.READING_DECIMAL})')} AS DOUBLE)"
    # The missing token is cast to the number of that name.  Adding zero turns -0 into 0.
    return f"nanvl(try_cast({text} AS DOUBLE), CAST(NULL AS DOUBLE)) + 0D"


def _reading_sql() -> str:
    """SQL for the converted value of a parsed field ``f``."""
    return f"""CASE f.rule WHEN '{INCH}' THEN {_converted(INCH, "f.number")} WHEN '{MMHG}' THEN {_converted(MMHG, "f.number")}
        ELSE {_converted(NUMBER, "f.number")} END"""


def _judged_fields(layout_col: str, layouts: list[Layout], parts: list[str]) -> str:
    """SQL for an array with a struct of ``parts`` for every field ``f`` of the row's layout in ``_line``."""
    # First each field's trimmed text, sliced at the row's layout offsets, ...
    fields = _sql_case(layout_col, layouts, lambda l_: "array(" + ", ".join(
        f"named_struct('name', '{f.name}', 'rule', '{f.rule}', 'start', {f.start}, "
        f"'width', {_OPEN_END if f.end is None else f.end - f.start})" for f in l_.fields) + ")")
    texts = f"""transform({fields}, f -> named_struct('name', f.name, 'rule', f.rule, 'text', btrim(
        CASE WHEN length(_line) > f.start THEN substr(_line, f.start + 1, f.width) END, {_sql_string(TRIM_CHARACTERS)})))"""
    # ... then its integer or exact decimal, ...
    digits = f"IF(length(f.text) >= {_SPARE_LENGTH}, regexp_replace(f.text, {_sql_string(N.SPARE_DECIMALS)}, '$1'), f.text)"
    parsed = f"""transform({texts}, f -> named_struct('name', f.name, 'rule', f.rule, 'text', f.text,
        'int', CASE WHEN f.rule = '{INT}' AND f.text RLIKE {_sql_string(N.PLAIN_INTEGER)} THEN try_cast(f.text AS INT) END,
        'number', CASE WHEN f.rule NOT IN ('{INT}', '{NOTE}') AND f.text RLIKE {_sql_string(N.PLAIN_DECIMAL)}
                       THEN try_cast({digits} AS {N.READING_DECIMAL}) END))"""
    # ... and last what is made of it.
    return f"transform({parsed}, f -> named_struct({', '.join(parts)}))"


# Readings below this size with at most two decimals are held exactly enough to be told by their hundredfold.
_HUNDREDTHS_LIMIT = "1e9D"


_MILLION = 10**6


def _millionths(rule: str) -> tuple[int, int]:
    """A reading's conversion factor, and what to add before the last digits are cut, so that they are rounded; in millionths."""
    if rule == INCH:
        return int(N.TENTH_INCH_HPA * _MILLION), _MILLION // 2
    if rule == MMHG:
        return int(N.MMHG_HPA * _MILLION), _MILLION - 1
    return _MILLION, 0


def decode_sound(lines: DataFrame, layouts: Iterable[Layout], columns: list[str], keep: Iterable[str] = (),
                 layout_col: str = "layout", value_col: str = "value") -> DataFrame:
    """What ``decode_mixed`` returns for lines that are known to be well formed, such as those of loaded files.

    No pattern is matched: integers and readings are cast from their slices.  Only lines with a very large reading or one
    of more than two decimals are parsed as exact decimals, field by field.
    """
    keep, layouts = list(keep), list(layouts)
    if any(f.rule == NOTE for lay in layouts for f in lay.fields):
        return decode_mixed(lines, layouts, columns, keep, layout_col, value_col)
    quoted = [f"`{c}`" for c in keep]
    of_layout = [{f.name: f for f in lay.fields} for lay in layouts]

    def pick(name: str, number) -> str:
        """SQL for a number of the column's field in the row's layout; null where the layout lacks the column."""
        found = ["CAST(NULL AS INT)" if name not in fs else str(number(lay, fs[name])) for lay, fs in zip(layouts, of_layout)]
        return f"get(array({', '.join(found)}), _layout)"

    position = _sql_case(f"`{layout_col}`", layouts, layouts.index)
    staged = lines.selectExpr(*quoted, f"`{layout_col}` AS _name", f"`{value_col}` AS _line", f"{position} AS _layout")
    # The fields that the row's layout has, as doubles; they hold every integer and the missing token exactly.
    slices = _sql_case("_name", layouts, lambda lay: "array(" + ", ".join(
        f"named_struct('start', {f.start + 1}, 'width', {_OPEN_END if f.end is None else f.end - f.start})" for f in lay.fields) + ")")
    numbers = f"transform({slices}, f -> nanvl(try_cast(substr(_line, f.start, f.width) AS DOUBLE), CAST(NULL AS DOUBLE)))"
    values = staged.selectExpr(*quoted, "_name", "_line", "_layout", f"{numbers} AS _numbers")
    exact = _judged_fields("_name", layouts, [
        f"'double', CASE f.rule WHEN '{INT}' THEN CAST(f.int AS DOUBLE) ELSE CAST({_reading_sql()} AS DOUBLE) END"])
    plain = "_numbers"
    converted = [lay for lay in layouts if any(f.rule in (INCH, MMHG) for f in lay.fields)]
    if converted:
        # All products are whole numbers, hence exact.
        factor, carry = (_sql_case("_name", converted, lambda lay: "array(" + ", ".join(
            f"{_millionths(f.rule)[part]}L" for f in lay.fields) + ")") for part in (0, 1))
        names = ", ".join(f"'{lay.name}'" for lay in converted)
        plain = f"""IF(_name IN ({names}), transform(_numbers, (x, k) -> sign(x) * ((abs(CAST(rint(x * 100) AS BIGINT)
            * get({factor}, k)) + get({carry}, k)) div {_MILLION}L) / 100D), _numbers)"""
    long = f"exists(_numbers, x -> abs(x) >= {_HUNDREDTHS_LIMIT} OR rint(x * 100) / 100 != x)"
    decided = values.selectExpr(*quoted, "_layout", f"IF({long}, {exact}.double, {plain}) AS _values")
    found = []
    for name in columns:
        value = f"get(_values, {pick(name, lambda lay, f: lay.fields.index(f))})"
        whole = name in DATE_COLUMNS or any(name in fs and fs[name].rule == INT for fs in of_layout)
        # Adding zero turns -0 into 0.
        found.append(f"'{name}', CAST({value} AS INT)" if whole else f"'{name}', {value} + 0D")
    # Emitted through a one-row generator for the same reason as in ``decode_mixed``.
    return decided.selectExpr(*quoted, f"""inline(array(named_struct({', '.join(found)}, 'malformed', false,
        'problem', CAST(NULL AS STRING))))""")


def decode_mixed(
    lines: DataFrame,
    layouts: Iterable[Layout],
    columns: list[str],
    keep: Iterable[str] = (),
    layout_col: str = "layout",
    value_col: str = "value",
    with_problem: bool = True,
    as_text: bool = False,
) -> DataFrame:
    """Decode lines whose layout varies per row (named in ``layout_col``) into the ``columns`` superset.

    ``as_text`` returns every value as text: passed-through fields as written, whatever they hold, so that they never
    make a line malformed; integers in plain digits; other readings with two decimals, or 'NaN'.

    With no ``columns`` and ``with_problem=False`` it only validates: each line gets ``malformed``.

    Most lines are plain (see ``plain_line``): one pattern finds them well formed, and their slices are cast as they are.
    For all others, the row's layout gives an array with the offsets and rule of each of its fields, and the same few
    expressions slice, trim, parse and judge every element.  Such expressions also keep Spark from fusing the decode into
    one method of generated code, which would be too long for the JVM to compile and so be interpreted for every line.
    A column a row's layout lacks is null; rows of an unknown layout are malformed (``unknown_layout``).
    """
    keep = [f"`{c}`" for c in keep]
    layouts = list(layouts)
    lay, value = f"`{layout_col}`", f"`{value_col}`"
    names = ", ".join(f"'{lay_.name}'" for lay_ in layouts)
    min_length = _sql_case(lay, layouts, lambda l_: l_.min_length)

    # Stage 1: is the line plain?  Texts are returned as written, so there the question doesn't arise.
    plain = "false" if as_text else _sql_case(lay, layouts, lambda l_: f"{value} RLIKE {_sql_string(plain_line(l_))}")
    staged = lines.selectExpr(
        *keep, f"{lay} AS _layout", f"{value} AS _line", f"coalesce({lay} IN ({names}), false) AS _known",
        f"coalesce(length({value}) < {min_length}, true) AS _short", f"coalesce({plain}, false) AS _plain")

    # Stage 2: every field of the other lines, with its verdict and converted value under its rule.
    missing = f"coalesce(f.text = '{N.MISSING_TOKEN}', false)"
    passes = "true" if as_text else f"f.number IS NOT NULL OR {missing} OR coalesce(f.text = '', true)"
    bad = f"""CASE f.rule WHEN '{INT}' THEN f.int IS NULL WHEN '{NOTE}' THEN false WHEN '{TEXT}' THEN NOT ({passes})
        ELSE f.number IS NULL AND NOT {missing} END"""
    reading = _reading_sql()
    parts = [f"'name', f.name, 'bad', {bad}"]
    if columns and as_text:
        parts.append(f"""'text', CASE f.rule WHEN '{INT}' THEN CAST(f.int AS STRING) WHEN '{TEXT}' THEN coalesce(f.text, '')
            WHEN '{NOTE}' THEN f.text
            ELSE IF({missing}, '{N.MISSING_TOKEN}', CAST(CAST({reading} AS DECIMAL(38,2)) AS STRING)) END""")
    elif columns:
        parts += ["'text', nullif(f.text, '')", "'int', f.int", f"'double', CAST({reading} AS DOUBLE)"]
    judged = _judged_fields("_layout", layouts, parts)
    decided = staged.selectExpr(*keep, "_layout", "_line", "_known", "_short", "_plain", f"IF(_plain, NULL, {judged}) AS _fields")

    # Stage 3: the columns, the malformed flag and the first problem.
    found = ["NOT _plain AND coalesce(NOT _known OR _short OR exists(_fields, f -> f.bad), true) AS _malformed"]
    if with_problem:
        found.append(f"""CASE WHEN _plain THEN NULL WHEN NOT _known THEN 'unknown_layout' WHEN _short THEN '{SHORT_LINE}'
            ELSE get(filter(_fields, f -> f.bad), 0).name END AS _problem""")
    for n, name in enumerate(columns):
        places = {l_.name: (k, f) for l_ in layouts for k, f in enumerate(l_.fields) if f.name == name}
        rules = {f.rule for _, f in places.values()}
        if as_text or NOTE in rules:
            part, kind = "text", "STRING"
        elif INT in rules or (not rules and name in DATE_COLUMNS):
            part, kind = "int", "INT"
        else:
            part, kind = "double", "DOUBLE"
        if not places:
            found.append(f"CAST(NULL AS {kind}) AS _c{n}")
            continue
        has_it = [l_ for l_ in layouts if l_.name in places]
        place = _sql_case("_layout", has_it, lambda l_: places[l_.name][0])
        cast = _sql_case("_layout", has_it, lambda l_: _plain_value(places[l_.name][1]))
        general = f"CAST(get(_fields, {place}).{part} AS {kind})"
        found.append(f"{general if part == 'text' else f'IF(_plain, {cast}, {general})'} AS _c{n}")
    named = [f"'{name}', _c{n}" for n, name in enumerate(columns)] + ["'malformed', _malformed"]
    if with_problem:
        named.append("'problem', _problem")
    # They are emitted through a one-row generator so that later filters on decoded columns (real dates, non-null
    # readings) run on the decoded values instead of being pushed below this point, where they would re-run the
    # whole parsing inside the join with the listings.
    return decided.selectExpr(*keep, *found).selectExpr(*keep, f"inline(array(named_struct({', '.join(named)})))")
