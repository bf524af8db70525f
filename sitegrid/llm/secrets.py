"""Find credentials in text, linking parts that only mean something together.

Three strong kinds of span are always reported: assigned secrets, access identifiers and
long hexadecimal strings. Weaker candidates (account names, bare keys, service addresses)
are everywhere in ordinary text, so they are reported only if a complementary part stands
within the same scope: a secret next to an identifier or an endpoint, or the reverse. A part never
complements what it overlaps, and a bare hash does not turn an address into a credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.sizing import work_folder

SCOPE = 200  # code points at most between two parts that belong together

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
ACCOUNT = r"""(?i:user(?:name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}"""
KEY = r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{32,}={0,2}"
ENDPOINT = r"""(?:https?|ftp|jdbc:[a-z]+|mongodb|redis|amqp)://[^\x20\x09-\x0D"'<>]+"""
#: Kinds in the order in which spans with the same start are listed, the strong ones first.
KINDS = ("assign", "access", "hex", "account", "key", "endpoint")
_STRONG = 3
#: What each kind is good for, and which of that the weak kinds need next to them.
_SECRET, _HASH, _IDENTITY, _PLACE = range(4)
_ROLE_OF = (_SECRET, _IDENTITY, _HASH, _IDENTITY, _SECRET, _PLACE)
_NEEDS = {3: (_SECRET, _HASH), 4: (_IDENTITY, _PLACE), 5: (_SECRET,)}
_SPANS = "array<struct<start:int,kind:int,end:int>>"
_GROUP = 100


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _walk(items: Column, step, kind: str, view=lambda at, group: F.lit(None)) -> Column:
    """Go through ``items`` from place 0 on: struct of the last place (``at``) and all that was ``found``.

    ``step(at, item, view)`` returns the next place and an array of type ``kind``. Arrays grow in groups, so the time
    is in line with the number of items. ``view(at, group)`` is worked out once for each group.
    """

    def add_group(everything: Column, done: Column, first: Column) -> Column:
        def walk(group: Column, seen: Column) -> Column:
            def add(now: Column, item: Column) -> Column:
                at, found = step(now["at"], item, seen)
                return F.struct(at.alias("at"), F.concat(now["found"], found).alias("found"))

            return F.aggregate(group, F.struct(done["at"].alias("at"), F.array().cast(kind).alias("found")), add)

        group = _bound(F.slice(everything, first, _GROUP), lambda group: _bound(view(done["at"], group), lambda seen: walk(group, seen)))
        return _bound(group, lambda g: F.struct(g["at"].alias("at"), F.concat(done["found"], F.array(g["found"])).alias("found")))

    def walk_all(everything: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(everything), F.lit(1)), F.lit(_GROUP))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("found"))
        return F.aggregate(firsts, start, lambda done, first: add_group(everything, done, first))

    return _bound(_bound(items, walk_all), lambda done: F.struct(done["at"].alias("at"), F.flatten(done["found"]).alias("found")))


def _spans(text: Column, pattern: str, kind: int, value_group: int = 0, least: int = 1) -> Column:
    """Spans of the pattern's matches whose group has ``least`` characters, in code points."""
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    values = F.regexp_extract_all(text, F.lit(pattern), value_group)
    widths = F.zip_with(matches, values, lambda m, v: F.struct(F.length(m).alias("width"), (F.length(v) >= least).alias("fits")))
    steps = F.zip_with(F.split(text, pattern, -1), widths, lambda gap, w: F.struct(F.length(gap).alias("gap"), w["width"].alias("width"), w["fits"].alias("fits")))

    def step(at: Column, x: Column, _: Column) -> tuple[Column, Column]:
        start = at + x["gap"]
        end = start + F.coalesce(x["width"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        return end, F.when(x["fits"], span).otherwise(F.array().cast(_SPANS))

    return F.when(text.rlike(pattern), _walk(steps, step, _SPANS)["found"]).otherwise(F.array().cast(_SPANS))


def strong_spans(text: Column) -> Column:
    """Spans of the three strong kinds, by start and then by kind."""
    return F.array_sort(F.concat(_spans(text, ASSIGN, 0, 2, 6), _spans(text, ACCESS, 1), _spans(text, HEX, 2)))


def weak_spans(text: Column) -> Column:
    """Spans that count only next to a complementary part."""
    return F.concat(_spans(text, ACCOUNT, 3), _spans(text, KEY, 4), _spans(text, ENDPOINT, 5))


def linked_parts(found: DataFrame, scope: int = SCOPE) -> DataFrame:
    """For each ``row``, the weak spans with a complementary part at most ``scope`` before or after them.

    An interval join on cells as wide as the scope. Of the starts and of the ends in a cell only the first and the
    last are kept, which settles whether a part is near enough without pairing parts with each other.
    """
    is_secret = lambda s: s["kind"].isin(0, 2, 4)
    both = F.exists(F.concat("strong", "weak"), is_secret) & F.exists(F.concat("strong", "weak"), lambda s: ~is_secret(s))
    parts = found.where((F.size("weak") > 0) & both).select("row", F.explode(F.concat("strong", "weak")).alias("span"))
    role = F.get(F.array(*map(F.lit, _ROLE_OF)), F.col("span.kind"))
    cell = lambda place: F.floor(place / scope)
    start, end = F.col("span.start"), F.col("span.end")
    side = lambda after, place: F.struct(F.lit(after).alias("after"), place.alias("place"))
    edges = parts.select("row", role.alias("role"), F.explode(F.array(side(True, start), side(False, end))).alias("edge"))
    cells = edges.groupBy("row", "role", "edge.after", cell(F.col("edge.place")).alias("cell")).agg(F.min("edge.place").alias("first"), F.max("edge.place").alias("last"))

    needs = F.create_map(*(x for kind, roles in _NEEDS.items() for x in (F.lit(kind), F.array(*map(F.lit, roles)))))
    look = lambda after, at: F.struct(F.lit(after).alias("after"), at.alias("cell"))
    places = F.array(look(True, cell(end)), look(True, cell(end) + 1), look(False, cell(start)), look(False, cell(start) - 1))
    weak = parts.where(F.col("span.kind") >= _STRONG).select("row", "span", F.explode(F.element_at(needs, F.col("span.kind"))).alias("role"))
    asked = weak.withColumn("_look", F.explode(places)).select("row", "span", "role", "_look.*")
    follows = F.col("after") & (F.col("last") >= end) & (F.col("first") <= end + scope)
    precedes = ~F.col("after") & (F.col("first") <= start) & (F.col("last") >= start - scope)
    return asked.join(cells, ["row", "role", "after", "cell"]).where(follows | precedes).groupBy("row").agg(F.collect_set("span").alias("linked"))


def _with_spans(docs: DataFrame, text: Column, keep: Column, scope: int) -> DataFrame:
    """``kept`` (the column ``keep``), ``strong`` and ``spans`` of every row."""
    work_folder(docs.sparkSession, "secrets")  # ensures a reliable checkpoint folder
    found = docs.select(keep.alias("kept"), strong_spans(text).alias("strong"), weak_spans(text).alias("weak"))
    found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    spans = F.array_sort(F.concat("strong", F.coalesce("linked", F.array().cast(_SPANS))))
    return found.join(linked_parts(found, scope), "row", "left").select("kept", "strong", spans.alias("spans"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """Secrets of every text: ``doc_id``, ``strong`` and ``spans``.

    ``strong`` and ``spans`` are arrays of (start, kind, end), by start and then by kind;
    positions count code points, the end is exclusive and ``kind`` is a place in ``KINDS``.
    ``spans`` adds the linked weak candidates to the strong ones. NULL counts as an empty text
    and has none. Every input row gives one row; equal texts give equal spans.
    """
    return _with_spans(docs, F.coalesce(F.col(text_col), F.lit("")), F.col(id_col), scope).withColumnRenamed("kept", "doc_id")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]", scope: int = SCOPE) -> DataFrame:
    """Replace every secret by ``mark``; overlapping spans give one mark.

    All rows and all other columns stay as they are, whatever they are called; a NULL text stays NULL.
    """
    found = _with_spans(docs, F.coalesce(F.col(text_col), F.lit("")), F.struct(*docs.columns), scope)
    text = F.col("kept")[text_col]

    # Finding a place in a text means counting from its start, so each group of spans gets its own piece.
    def piece(at: Column, group: Column) -> Column:
        end = F.array_max(F.transform(group, lambda s: s["end"]))
        return F.struct(at.alias("at"), F.substring(text, at + 1, F.greatest(end - at, F.lit(0))).alias("text"))

    def step(at: Column, s: Column, piece: Column) -> tuple[Column, Column]:
        gap = F.concat(F.substring(piece["text"], at - piece["at"] + 1, s["start"] - at), F.lit(mark))
        return F.greatest(at, s["end"]), F.when(s["start"] >= at, F.array(gap)).otherwise(F.array().cast("array<string>"))

    marked = _bound(
        _walk(F.col("spans"), step, "array<string>", piece), lambda done: F.concat(F.array_join(done["found"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    )
    clean = F.when(F.size("spans") > 0, marked).otherwise(text)
    return found.select(*((clean if c == text_col else F.col("kept")[c]).alias(c) for c in docs.columns))
