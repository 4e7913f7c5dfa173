"""Secrets in text, found with built-in expressions only.

Three patterns give the base findings: assigned credentials, access keys and long
hexadecimal strings.  Besides these, a window slides over every long candidate string; its
Shannon entropy, kept up to date from the counts of the character that enters and the
one that leaves, marks strings that are random for their class of characters.  An allow
list keeps ordinary identifiers out.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Base kinds in the order used for ties: pattern, group whose length counts, least length.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Candidate strings of the entropy scan hold letters, and mostly digits.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}"
#: Characters in the sliding window, and windows in a stretch of a long string.
WINDOW, STRETCH = 20, 240
#: Entropy in bits from which a window counts as random, by class of characters.
RANDOM_HEX, RANDOM_MIXED, RANDOM_LETTERS = 2.9, 3.6, 3.4
#: Never secrets: samples.  In strings of over so many characters these stand by chance.
SAMPLES, LONGEST_SAMPLE = "(?i:example|abcdef|0123456|1234567)", 100
#: Never secrets among strings with digits: UUIDs, letters followed by a number, paths and identifiers made of words.
ALLOWED = (
    r"^(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[A-Za-z]+[0-9]{1,8}|[A-Za-z]{2}[0-9]{10,32}"
    r"|(?:[A-Za-z]*+[0-9]{0,4}+[-_/=+]++)*+[A-Za-z]*+[0-9]{0,4}+)$"
)
#: Letters alone are an identifier if their capitals begin words or stand together, and if they can be
#: read: no five consonants in a row (common groups count as one), no q or j before a consonant.
CAPITALISED = r"^[-_/+]*+[a-z]?(?:[A-Z]*+[a-z]{2,}+|[A-Z]{2,}+|(?:An|As|At|By|De|Do|Id|If|In|Is|It|No|Of|On|Or|To|Up)(?![a-z])|[-_/+=]++)*+[A-Za-z]?=*$"
_CONSONANTS = "(?>sch|ch|ck|ph|th|tz|ng|st|[b-df-hj-np-tv-xz]){5}"
UNREADABLE = f"{_CONSONANTS}|q[^u_/+=-]|j[b-df-hj-np-tv-xz]|(?<![A-Z])(?=[A-Z]{{12}})[A-Z]*?(?i:{_CONSONANTS}|q[^u]|j[b-df-hj-np-tv-xz])"
#: Elements summed one by one; longer arrays are summed by blocks.
_BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda a, b: a + b)


def _before(steps: Column) -> Column:
    """Sum of all earlier elements, for each element of an array."""

    def from_blocks(steps: Column, blocks: Column) -> Column:
        ahead = F.transform(blocks, lambda _, b: _total(F.slice(blocks, 1, b)))
        return _let(ahead, lambda ahead: F.transform(steps, lambda _, i: F.get(ahead, F.floor(i / _BLOCK).cast("int"))
                    + _total(F.slice(steps, (i - i % _BLOCK + 1).cast("int"), (i % _BLOCK).cast("int")))))

    def blocks(steps: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1)), F.lit(_BLOCK))
        return _let(F.transform(starts, lambda s: _total(F.slice(steps, s, _BLOCK))), lambda b: from_blocks(steps, b))

    return _let(steps, blocks)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost matches that don't overlap: array of (start, end, value), in code points.

    `value` is the text of the group.  Null for a text without a match.
    """
    whole, value = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x).cast("bigint"))
    sizes = F.transform(whole, lambda x: F.length(x).cast("bigint"))
    parts = F.struct(gaps.alias("gap"), sizes.alias("size"), value.alias("value"))

    def placed(p: Column) -> Column:
        before = _before(F.zip_with(F.slice(p["gap"], 1, F.size(p["size"])), p["size"], lambda g, s: g + s))
        starts = F.zip_with(before, F.slice(p["gap"], 1, F.size(p["size"])), lambda b, g: b + g)
        ends = F.zip_with(starts, p["size"], lambda a, s: F.struct(a.alias("start"), (a + s).alias("end")))
        return F.zip_with(ends, p["value"], lambda e, v: F.struct(e["start"].alias("start"), e["end"].alias("end"), v.alias("value")))

    return F.when(text.rlike(pattern), _let(parts, placed))


def _weight(n: Column) -> Column:
    return F.when(n > 1, n * F.log2(n)).otherwise(0.0)


def _stretches(value: Column, window: int) -> Column:
    """The string in stretches that overlap by a window less one character, cut in one pass."""
    cut = F.regexp_extract_all(value, F.lit(f"(?=(.{{1,{STRETCH + window - 1}}})).{{1,{STRETCH}}}"), F.lit(1))
    return F.filter(cut, lambda s: F.length(s) >= window)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits, of any window of a string at least that long."""
    return F.array_max(F.transform(_stretches(value, window), lambda s: _stretch_entropy(s, window)))


def has_random_window(value: Column, least: Column, window: int = WINDOW) -> Column:
    """Whether any window reaches an entropy; the search ends in the first stretch that has one."""
    return F.exists(_stretches(value, window), lambda s: _stretch_entropy(s, window) >= least)


def _stretch_entropy(stretch: Column, window: int) -> Column:
    """Highest entropy of the windows of a stretch of characters from `+` to `z`.

    A text with one place per character holds the counts of the window; each step changes the two
    of the characters that leave and enter.
    """
    place = lambda char: F.ascii(char) - 42

    def counted(counts: Column, char: Column) -> Column:
        return F.ascii(F.substr(counts, place(char), F.lit(1))) - 65

    def changed(counts: Column, char: Column, by: int) -> Column:
        return F.overlay(counts, F.char(counted(counts, char) + 65 + by), place(char), F.lit(1))

    def step(state: Column, char: Column, by: int) -> tuple[Column, Column]:
        n = counted(state["counts"], char)
        return state["now"] - _weight(n) + _weight(n + by), changed(state["counts"], char, by)

    def enter(state: Column, char: Column) -> Column:
        now, counts = step(state, char, 1)
        return F.struct(now.alias("now"), now.alias("least"), counts.alias("counts"))

    def slide(state: Column, i: Column) -> Column:
        def arrive(kept: Column) -> Column:
            now, counts = step(kept, F.substr(stretch, i + window, F.lit(1)), 1)
            return F.struct(now.alias("now"), F.least(state["least"], now).alias("least"), counts.alias("counts"))

        now, counts = step(state, F.substr(stretch, i, F.lit(1)), -1)
        return _let(F.struct(now.alias("now"), counts.alias("counts")), arrive)

    none = F.struct(F.lit(0.0).alias("now"), F.lit(0.0).alias("least"), F.lit("A" * 80).alias("counts"))
    chars = F.transform(F.sequence(F.lit(1), F.lit(window)), lambda i: F.substr(stretch, i, F.lit(1)))
    steps = F.when(F.length(stretch) > window, F.sequence(F.lit(1), F.length(stretch) - window)).otherwise(F.array().cast("array<int>"))
    least = F.aggregate(steps, F.aggregate(chars, none, enter), slide, lambda s: s["least"])
    return F.lit(math.log2(window)) - least / window


def _spans(found: Column, kind: str, rank: int) -> Column:
    spans = F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))
    return F.coalesce(spans, F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>"))


def base_secrets(text: Column | str) -> Column:
    """Findings of the three patterns: array of (start, rank, end, kind), by start and kind."""
    text = F.col(text) if isinstance(text, str) else text

    def found(kind: str, pattern: str, group: int, least: int) -> Column:
        long_enough = F.filter(matches(text, pattern, group), lambda m: F.length(m["value"]) >= least)
        return _spans(long_enough, kind, list(KINDS).index(kind))

    return F.array_sort(F.concat(*(found(kind, *rule) for kind, rule in KINDS.items())))


def random_strings(text: Column | str) -> Column:
    """Candidate strings whose sliding-window entropy marks them as random, without the allowed ones."""
    text = F.col(text) if isinstance(text, str) else text

    def random(m: Column) -> Column:
        value, letters = m["value"], ~m["value"].rlike("[0-9]")
        least = F.when(letters, RANDOM_LETTERS).when(value.rlike("^[0-9a-fA-F]+$"), RANDOM_HEX).otherwise(RANDOM_MIXED)
        identifier = F.when(letters, value.rlike(CAPITALISED) & ~value.rlike(UNREADABLE)).otherwise(value.rlike(ALLOWED))
        sample = (F.length(value) <= LONGEST_SAMPLE) & value.rlike(SAMPLES)
        return F.when(~identifier & ~sample, has_random_window(value, least)).otherwise(False)

    return _spans(F.filter(matches(text, CANDIDATE), random), "entropy", len(KINDS))


def find_secrets(base: Column | str, random: Column | str) -> Column:
    """All findings: the base ones, and the random strings that overlap none of these."""
    base, random = (F.col(c) if isinstance(c, str) else c for c in (base, random))
    new = F.filter(random, lambda r: ~F.exists(base, lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return F.array_sort(F.concat(base, new))


def describe(spans: Column | str) -> Column:
    """Findings as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column | str, spans: Column | str, mark: str = "[secret]") -> Column:
    """The text with every finding replaced by a mark; overlapping findings share one."""
    text, spans = (F.col(c) if isinstance(c, str) else c for c in (text, spans))

    def step(done: Column, s: Column) -> Column:
        gap = F.substr(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        new = F.struct(F.concat(done["text"], gap, F.lit(mark)).alias("text"), s["end"].alias("at"))
        return F.when(s["start"] >= done["at"], new).otherwise(F.struct(done["text"].alias("text"), F.greatest(done["at"], s["end"]).alias("at")))

    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("at"))
    rest = lambda done: F.concat(done["text"], F.substr(text, (done["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)
