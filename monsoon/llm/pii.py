"""Personal data in texts: generous candidates, judged by boosted trees on their format and context.

Plain rules for each kind of data give spans that always count. They drop a number that touches another
one, and know neither phone numbers without a plus nor addresses such as "jo [at] mail [dot] com", so generators
propose further, overlapping candidates. The trees learn from candidates that the rules decide, and judge the rest.

All work on texts is done by built-in functions. Texts are cut into pieces of some hundred characters, at places that
no kind of data can span, so the cost of a text grows with its length and not with the square of its spans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monsoon.llm.boosted_trees import Cell, Tree, boost, log_odds, threshold_for
from monsoon.llm.text_columns import whole_text

# Share of real data among the accepted candidates that thresholds aim for.
PRECISION = 0.95

# A text without one of these signs or a long number has none of the data; most texts end here.
SIGNS = ("@", "[at]", "(at)")
LONG_NUMBER = r"[0-9][0-9 ().-]{5,}[0-9]"

# A piece ends after a character that no pattern below takes, or a blank between letters.
PIECE = r"(?s).{512}.*?(?:[^A-Za-z0-9._%+@()\[\] -]|[A-Za-z] (?=[A-Za-z])|\z)|.+"
# Characters of the piece before that are looked at for words which name a number.
CONTEXT = 30

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"


@dataclass(frozen=True)
class Kind:
    """Data of one kind: the rule's pattern, and the pattern of further candidates.

    Patterns start only where a run of characters starts, so that long runs take linear time.
    """

    name: str
    pattern: str
    candidates: str


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|\[at\]|\(at\)) ?[A-Za-z0-9-]++"
        # A dot with a blank only after it ends a sentence.
        r"(?:(?: \. | ?\.| ?(?:\[dot\]|\(dot\)) ?)[A-Za-z0-9-]++)++",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"(?<![0-9])[0-9]{1,3}+\.[0-9]{1,3}+\.[0-9]{1,3}+\.[0-9]{1,3}(?![0-9])",
    ),
    Kind(
        "card",
        r"(?<![0-9])[0-9]++(?:[ -][0-9]++)*+",
        r"(?<![0-9])(?:[0-9]{16,19}+|[0-9]{4}+[ -][0-9]{4}+[ -][0-9]{4}+[ -][0-9]{4}+)(?![0-9])",
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"(?<![0-9][ .-])(?:\+[0-9]{1,3}+[ .-]?+)?+(?:\([0-9]{2,4}+\)|(?<![0-9])[0-9]{3}+)[ .-]?+[0-9]{3}+[ .-][0-9]{4}+(?![ .-]?[0-9])",
    ),
)

# Words near a number that name what it is.
CUES = r"(?i)(?:mail|phone|tel|call|mobile|fax|card|visa|credit|pay|address|host|server|contact)[^\n]{0,20}$"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": value.contains("@"),
        "ip": value.rlike(rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"),
        "card": F.length(digits).between(16, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def _as_plain(kind: Column, value: Column) -> Column:
    """A candidate as the plain rules would have it written."""
    marks = F.regexp_replace(F.regexp_replace(value, r"\[at\]|\(at\)", "@"), r"\[dot\]|\(dot\)", ".")
    names = [k.name for k in KINDS]
    return (
        F.when(kind == names.index("email"), F.replace(marks, F.lit(" "), F.lit("")))
        .when((kind == names.index("phone")) & ~value.startswith("+"), F.concat(F.lit("+"), value))
        .otherwise(value)
    )


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used, also within lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(order: int, pattern: str, text: Column) -> Column:
    """All matches in a piece of text as an array of kind, start, end and value.

    The piece split by the pattern has what lies between the matches; lengths add up to the places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(found.alias("m"), F.split(text, pattern, -1).alias("g"))
    nothing = F.expr("cast(array() as array<struct<kind: int, start: int, end: int, value: string>>)")
    begin = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["g"])
        end = start + F.length(step["m"])
        span = F.struct(F.lit(order).alias("kind"), start.alias("start"), end.alias("end"), step["m"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    # What follows the last match has no match of its own.
    return F.aggregate(F.filter(steps, lambda step: step["m"].isNotNull()), begin, add, lambda state: state["spans"])


# Small whole numbers, so that all their combinations fit in one table of a few thousand rows.
FEATURES = ("kind", "valid", "digits", "separated", "before", "after", "cue")


def _neighbour(character: Column) -> Column:
    """0 for white space and the ends of the text, 1 for signs, 2 for letters and digits."""
    return F.when(character.rlike(r"^\s?$"), 0).when(character.rlike("[A-Za-z0-9]"), 2).otherwise(1)


def _judged(span: Column, piece: Column, plain_spans: Column) -> Column:
    """A candidate with its features and what the plain rules say about it."""
    value, start, end = span["value"], span["start"], span["end"]
    plain = _as_plain(span["kind"], value)
    valid = F.coalesce(*(F.when(span["kind"] == i, _valid(k.name, plain)) for i, k in enumerate(KINDS)))
    context = F.right(F.concat(piece["lead"], F.left(piece["text"], start)), F.lit(CONTEXT))
    after = F.substring(F.concat(piece["text"], piece["next"]), end + 1, F.lit(1))
    overlaps = lambda other: (other["start"] < end) & (other["end"] > start)
    same = lambda other: (other["kind"] == span["kind"]) & (other["start"] == start) & (other["end"] == end)
    columns = {
        "kind": span["kind"],
        "start": start,
        "end": end,
        "value": value,
        "valid": valid.cast("int"),
        "digits": F.least(F.length(F.regexp_replace(value, "[^0-9]", "")), F.lit(20)),
        "separated": plain.rlike("[ ()-]").cast("int"),
        "before": _neighbour(F.right(context, F.lit(1))),
        "after": _neighbour(after),
        "cue": context.rlike(CUES).cast("int"),
        "known": F.exists(plain_spans["base"], same),
        "covered": F.exists(plain_spans["base"], overlaps),
        "open": F.exists(plain_spans["dropped"], overlaps) | (plain != value),
    }
    return F.struct(*(column.alias(name) for name, column in columns.items()))


def _found_in(piece: Column) -> Column:
    """The ``base`` spans of a piece and its overlapping ``candidates``."""
    text = piece["text"]
    gate = reduce(Column.__or__, [text.contains(sign) for sign in SIGNS]) | text.rlike(LONG_NUMBER)

    def tested(order: int, kind: Kind, searched: Column) -> Column:
        spans = _matches(order, kind.pattern, searched)
        return F.transform(spans, lambda s: F.struct(_valid(kind.name, s["value"]).alias("valid"), s.alias("span")))

    def sorted_out(matches: Column) -> Column:
        spans = lambda keep: F.transform(F.filter(matches, keep), lambda m: m["span"])
        long = lambda m: ~m["valid"] & (F.length(m["span"]["value"]) > 19)
        return F.struct(spans(lambda m: m["valid"]).alias("base"), spans(long).alias("dropped"))

    def with_candidates(searched: Column, plain_spans: Column) -> Column:
        proposed = F.concat(*(_matches(i, k.candidates, searched) for i, k in enumerate(KINDS)))
        judged = F.transform(proposed, lambda span: _judged(span, piece, plain_spans))
        return F.struct(plain_spans["base"].alias("base"), judged.alias("candidates"))

    def search(searched: Column) -> Column:
        matches = F.concat(*(tested(i, k, searched) for i, k in enumerate(KINDS)))
        return _bound(_bound(matches, sorted_out), lambda plain_spans: with_candidates(searched, plain_spans))

    return _bound(F.when(gate, text).otherwise(""), search)


def _with_pieces(docs: DataFrame) -> DataFrame:
    """``docs`` with ``pieces`` of their texts: where each starts, its text, and what was found in it."""

    def surrounded(parts: Column) -> Column:
        near = lambda i: F.coalesce(F.get(parts, i), F.lit(""))
        return F.transform(
            parts,
            lambda part, i: F.struct(
                part.alias("text"),
                F.when(i > 0, F.right(near(i - 1), F.lit(CONTEXT))).otherwise("").alias("lead"),
                F.left(near(i + 1), F.lit(1)).alias("next"),
            ),
        )

    lengths = lambda parts: F.transform(parts, lambda part: F.length(part))
    starts = lambda sizes: F.aggregate(
        sizes, F.array(F.lit(0)), lambda known, size: F.concat(known, F.array(F.element_at(known, -1) + size))
    )
    parts = F.regexp_extract_all("text", F.lit(PIECE), F.lit(0))
    found = F.transform(
        _bound(parts, surrounded), lambda p: F.struct(p["text"].alias("text"), _found_in(p).alias("found"))
    )
    # Generating one row from one keeps later expressions from being merged with these, which would repeat them.
    held = F.array(F.struct(found.alias("pieces"), _bound(_bound(parts, lengths), starts).alias("starts")))
    return docs.select("*", F.inline(held))


@dataclass(frozen=True)
class SpanModel:
    """Trees that score candidates, and the score from which each kind is accepted."""

    trees: list[Tree]
    thresholds: tuple[float, ...]

    def accepts(self, candidate: Column) -> Column:
        """Whether a candidate's features are those of personal data."""
        score = log_odds(self.trees, [candidate[name] for name in FEATURES])
        bounds = [F.when(candidate["kind"] == i, F.lit(t)) for i, t in enumerate(self.thresholds)]
        return score >= F.coalesce(*bounds)


def learn_spans(docs: DataFrame, precision: float = PRECISION) -> SpanModel:
    """Learn from every candidate that the plain rules decide: their spans, and what touches none of them.

    Left open are candidates within a long run of numbers that a rule dropped, and those written in a way that no
    rule knows; they are judged by what they share with known data. Only counts of feature
    combinations reach the driver.
    """
    pieces = _with_pieces(docs.select(whole_text().alias("text"))).select(F.explode("pieces.found.candidates"))
    rows = pieces.select(F.inline("col"))
    decided = rows.where("known or not (covered or open)")
    counts = decided.groupBy(*FEATURES).agg(F.sum(F.col("known").cast("long")), F.count("*")).collect()
    cells = sorted((Cell(tuple(row[:-2]), row[-2], row[-1] - row[-2]) for row in counts), key=lambda c: c.values)
    trees = boost(cells)
    own = [[c for c in cells if c.values[0] == i] for i in range(len(KINDS))]
    return SpanModel(trees, tuple(threshold_for(trees, part, precision) for part in own))


def _with_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with ``pieces`` and ``starts``, and in ``spans`` the accepted ones of each piece beside its ``base``."""

    def accepted(piece: Column) -> Column:
        more = F.filter(piece["found"]["candidates"], lambda c: ~c["covered"] & model.accepts(c))
        plain = F.transform(more, lambda c: F.struct(c["kind"], c["start"], c["end"], c["value"]))
        return F.array_distinct(F.concat(piece["found"]["base"], plain))

    rows = _with_pieces(docs)
    return rows.select("*", F.inline(F.array(F.struct(F.transform("pieces", accepted).alias("spans")))))


def _placed(spans: Column) -> Column:
    """The spans of all pieces in order of kind and place, with places in the whole text."""
    moved = F.transform(
        spans,
        lambda own, i: F.transform(
            own,
            lambda s: F.struct(
                s["kind"].alias("kind"),
                (s["start"] + F.get("starts", i)).alias("start"),
                (s["end"] + F.get("starts", i)).alias("end"),
            ),
        ),
    )
    return F.array_sort(F.flatten(moved))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*(F.lit(k.name) for k in KINDS))
    parts = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return F.array_join(parts, ",")


def find_personal_data(docs: DataFrame, precision: float = PRECISION) -> DataFrame:
    """Personal data in every whole text, one row for each row of ``docs``.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the spans of the plain rules, and ``base_sha256`` digests
    them. ``spans`` also has those that the trees accept, which may overlap each other. Places are code points from
    0, the end exclusive. Null and empty texts have no spans. Rows are judged by themselves, so repeated rows get equal results;
    a null id stays null and other columns are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    spans = _with_spans(rows, learn_spans(docs, precision))
    held = F.struct(_placed(F.col("pieces.found.base")).alias("base"), _placed(F.col("spans")).alias("all"))
    spans = spans.select("doc_id", F.inline(F.array(held)))
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")
    return spans.select(
        "doc_id",
        *(count(i).alias(f"n_{k.name}") for i, k in enumerate(KINDS)),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.col("all")).alias("spans"),
    )


def _masked(text: Column, spans: Column) -> Column:
    """A piece with each stretch of personal data replaced by its kind in brackets."""
    names = F.array(*(F.lit(f"[{k.name.upper()}]") for k in KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def replace(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        new = F.concat(state["out"], between, F.get(names, span["kind"]))
        out = F.when(span["start"] >= state["at"], new).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, begin, replace, rest)).otherwise(text)


def mask_personal_data(docs: DataFrame, precision: float = PRECISION) -> DataFrame:
    """``docs`` with each stretch of personal data replaced by its kind in brackets, such as ``[EMAIL]``.

    Of overlapping spans the first one names the kind. Null and empty texts stay as they are, and so do all other columns;
    repeated rows get equal results.
    """
    rows = _with_spans(docs.select(F.struct("*").alias("row"), F.col("text")), learn_spans(docs, precision))
    pieces = F.zip_with("pieces", "spans", lambda piece, spans: _masked(piece["text"], spans))
    masked = F.when(F.col("row.text").isNotNull(), F.array_join(pieces, ""))
    return rows.select(*(masked.alias(n) if n == "text" else F.col(f"row.`{n}`") for n in docs.columns))
