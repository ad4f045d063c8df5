"""Credentials in texts, found through a trigram index with DataFrame functions alone.

1. Each rule's regular expression gives literal strings of which a match must
   hold one, and so a Boolean query of trigrams.  A rule without such strings
   has to scan every text.
2. An inverted index maps each trigram of the queries to the rows that hold it,
   in blocks of bounded size.  Intersecting and uniting its lists answers the
   queries and leaves candidate rows per rule.
3. Candidates are verified with the expression itself.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoevents.llm.blocks import fresh_name

# Rows that share one set of index lists, about.
INDEX_BLOCK = 4096
# Matches that are collected together.
RUN = 256
# A query of more alternatives is not worth its trigrams.
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  ``value`` is the group whose length counts, 0 for the whole match."""

    kind: str
    pattern: str
    value: int
    least: int


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # Runs are matched whole, so asking for the length at once finds the same ones.
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
REDACTED = "[REDACTED]"


def mandatory_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings; every match of the pattern holds at least one string of each set."""
    from re import _constants as op
    from re import _parser

    found: list[set[str]] = []

    def walk(items, heads: set[str]) -> set[str]:
        """Extend the strings that may end here; when they can't be known any more, note them and start anew."""
        for kind, what in items:
            tails: set[str] | None = None
            if kind is op.LITERAL:
                tails = {chr(what).lower()}
            elif kind is op.SUBPATTERN:
                heads = walk(what[3], heads)
                continue
            elif kind is op.BRANCH:
                if all(k is op.LITERAL or k is op.MAX_REPEAT and r[:2] == (0, 1) and all(x[0] is op.LITERAL for x in r[2]) for part in what[1] for k, r in part):
                    tails = set().union(*(walk(part, {""}) for part in what[1]))
            elif kind is op.MAX_REPEAT and what[:2] == (0, 1) and all(k is op.LITERAL for k, _ in what[2]):
                tails = {"", "".join(chr(c).lower() for _, c in what[2])}
            joined = {h + t for h in heads for t in tails} if tails else set()
            if tails and len(joined) <= MOST_STRINGS:
                heads = joined
            else:
                found.append(heads)
                heads = {""}
        return heads

    found.append(walk(_parser.parse(pattern), {""}))
    return [strings for strings in found if all(len(s) >= 3 for s in strings)]


def _trigrams(string: str) -> list[str]:
    return sorted({string[i : i + 3] for i in range(len(string) - 2)})


def candidates(docs: DataFrame, row: Column, text: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(row, kinds): which rules with mandatory trigrams may match in which rows, by the inverted index."""
    queries = {r.kind: q for r in rules if (q := mandatory_strings(r.pattern))}
    wanted = sorted({t for q in queries.values() for strings in q for s in strings for t in _trigrams(s)})
    lower = docs.select(row.alias("row"), F.lower(text).alias("lower")).where(F.col("lower").isNotNull())
    held = lower.select("row", F.explode(F.filter(F.array(*map(F.lit, wanted)), lambda t: F.contains(F.col("lower"), t))).alias("trigram"))
    # Row numbers are hashes, so their top bits deal them evenly whatever the number of rows.
    blocks = max(1, docs.count() // INDEX_BLOCK)
    lists = held.groupBy(F.pmod("row", F.lit(blocks)).alias("block"), "trigram").agg(F.collect_set("row").alias("rows"))
    index = lists.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "rows"))).alias("lists"))
    none = F.array().cast("array<bigint>")

    def answer(query: list[set[str]]) -> Column:
        def holding(string: str) -> Column:
            return reduce(F.array_intersect, [F.coalesce(F.try_element_at("lists", F.lit(t)), none) for t in _trigrams(string)])

        return reduce(F.array_intersect, [reduce(F.array_union, map(holding, sorted(strings))) for strings in query])

    found = index.select(F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), answer(q).alias("rows")) for k, q in queries.items()))).alias("x"))
    return found.select("x.kind", F.explode("x.rows").alias("row")).groupBy("row").agg(F.collect_set("kind").alias("kinds"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed a single time."""
    return F.get(F.transform(F.array(value), use), 0)


def _in_runs(values: Column, state: Column, add: Callable[[Column, Column], Column]) -> Column:
    """The states after each run of at most ``RUN`` values, where ``add(state, run)`` starts from the state before.

    What a run collects is thus never copied while later runs collect theirs.
    """
    run = lambda v: F.transform(F.sequence(F.lit(0), F.greatest(F.size(v) - 1, F.lit(0)), F.lit(RUN)), lambda i: F.slice(v, i + 1, F.lit(RUN)))
    return F.aggregate(_once(values, run), F.array(state), lambda done, part: F.concat(done, F.array(add(F.element_at(done, -1), part))))


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """Array of (start, number, end) of a rule's matches in order, in characters, end exclusive."""
    pattern = F.lit(rule.pattern)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.value)) if rule.value else hits
    # What lies between the matches tells where they are.
    parts = F.arrays_zip(F.slice(F.split(text, rule.pattern, -1), 1, F.size(hits)).alias("gap"), hits.alias("hit"), values.alias("value"))
    none = F.array().cast("array<struct<start:int,number:int,end:int>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.array(F.struct(start.alias("start"), F.lit(number).alias("number"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= rule.least, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    begin = lambda at: F.struct(at.alias("at"), none.alias("spans"))
    found = _in_runs(parts, begin(F.lit(0)), lambda before, run: F.aggregate(run, begin(before["at"]), add))
    return F.when(F.regexp_like(text, pattern), F.flatten(F.transform(found, lambda s: s["spans"]))).otherwise(none)


def find_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, str]:
    """The table with one more column, whose name is returned too: array of (start, number of the rule, end), by start.

    Matches of one rule never overlap; those of different rules may.  Null and empty texts have none.
    """
    row, kinds, spans = (fresh_name(docs, n) for n in ("row", "kinds", "spans"))
    columns = [c for c in docs.columns if c != text]
    number = F.xxhash64(text, *(c for c in columns if docs.schema[c].dataType.typeName() in ("long", "integer", "string")))
    found = candidates(docs, number, text, rules).withColumnsRenamed({"row": row, "kinds": kinds})
    searched = docs.withColumn(row, number).join(found, row, "left")
    indexed = {r.kind for r in rules if mandatory_strings(r.pattern)}
    each = []
    for i, rule in enumerate(rules):
        body = F.coalesce(F.col(text), F.lit(""))
        each.append(_spans(F.when(F.array_contains(kinds, rule.kind), body).otherwise("") if rule.kind in indexed else body, rule, i))
    return searched.withColumn(spans, F.array_sort(F.concat(*each))).drop(row, kinds), spans


def listed(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["number"]), s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The table with every secret in the text column replaced by a mark; overlapping ones share one mark."""
    found, spans = find_secrets(docs, text, rules)
    body = F.col(text)

    begin = lambda at: F.struct(at.alias("at"), F.lit("").alias("done"))

    def cut(before: Column, run: Column) -> Column:
        """The text from where the last run ended to the end of this one, with marks."""
        first = before["at"]

        def mark(state: Column, s: Column, part: Column) -> Column:
            between = F.substr(part, state["at"] - first + 1, s["start"] - state["at"])
            marked = F.when(s["start"] >= state["at"], F.concat(state["done"], between, F.lit(REDACTED))).otherwise(state["done"])
            return F.struct(F.greatest(s["end"], state["at"]).alias("at"), marked.alias("done"))

        last = F.greatest(first, F.array_max(F.transform(run, lambda s: s["end"])))
        return _once(F.substr(body, first + 1, last - first), lambda part: F.aggregate(run, begin(first), lambda state, s: mark(state, s, part)))

    runs = _in_runs(F.col(spans), begin(F.lit(0)), cut)
    marked = _once(runs, lambda r: F.concat(F.array_join(F.transform(r, lambda s: s["done"]), ""), F.substr(body, F.element_at(r, -1)["at"] + 1)))
    return found.withColumn(text, F.when(F.size(spans) > 0, marked).otherwise(body)).drop(spans)
