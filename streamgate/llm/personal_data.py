"""Personal data in text, found by expanding anchors.

An Aho-Corasick automaton finds the places worth looking at: at-signs, digits,
plus signs, web schemes and words that announce an identifier.  From each one a
small deterministic parser walks to the boundaries of the email, address,
number or account and validates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgate.llm.tables import read_table

#: Kinds in the order in which their spans are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
EXTRA_KINDS = ("url", "account")
KINDS = BASE_KINDS + EXTRA_KINDS

_DIGITS = "0123456789"
_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGIT_CHAIN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_REST = re.compile(r"[^\s<>\"']+")
#: Words that announce an account or identity number, a few separators, then the number itself.
_CUES = ("account", "iban", "passport", "ssn", "token", "api_key", "secret")
_CUE_VALUE = re.compile(r"[ \t]*(?:no\.?|number|id)?[ \t]*[:=#]?[ \t]*[\"']?([A-Za-z0-9][A-Za-z0-9-]{5,63})(?![A-Za-z0-9-])", re.I)

_SPANS = "array<struct<kind: string, start: int, end: int>>"


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _small_part(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for kind, words in (("@", "@"), ("digit", _DIGITS), ("+", "+"), ("url", ("http://", "https://", "ftp://")), ("cue", _CUES)):
        for word in words:
            for form in {word, word.upper(), word.capitalize()}:
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans of one text as (kind, start, end) in code points, end exclusive, by kind as listed in KINDS, then start.

    Spans of one kind never overlap: each search goes on where the last match
    ended, whether or not that match was valid.
    """
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)
    for last, (anchor, length) in _automaton().iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= done["ip"]:
                if match := _DOTTED.match(text, at):
                    done["ip"] = match.end()
                    if all(map(_small_part, match[0].split("."))):
                        spans["ip"].append(match.span())
                else:  # no other digit of this run can begin a match
                    done["ip"] = at + _run(text, at)
            if at >= done["card"] and (match := _DIGIT_CHAIN.match(text, at)):
                done["card"] = match.end()
                digits = match[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and _luhn(digits):
                    spans["card"].append(match.span())
        elif anchor == "@":
            before = text[done["email"] : at]
            start = at - (len(before) - len(before.rstrip(_LOCAL_PART)))
            if start < at and (match := _DOMAIN.match(text, at + 1)):
                spans["email"].append((start, match.end()))
                done["email"] = match.end()
            else:
                done["email"] = max(done["email"], at + 1)
        elif anchor == "+":
            if at >= done["phone"] and (match := _PHONE.match(text, at)):
                done["phone"] = match.end()
                if 8 <= sum(map(match[0].count, _DIGITS)) <= 15:
                    spans["phone"].append(match.span())
        elif anchor == "url":
            if at >= done["url"] and (match := _URL_REST.match(text, last + 1)):
                end = last + 1 + len(match[0].rstrip(".,;:!?)"))
                done["url"] = match.end()
                if end > last + 1:
                    spans["url"].append((at, end))
        elif at >= done["account"] and (match := _CUE_VALUE.match(text, last + 1)) and any(map(match[1].count, _DIGITS)):
            spans["account"].append(match.span(1))
            done["account"] = match.end()
    return [(kind, start, end) for kind in KINDS for start, end in spans[kind]]


_DIGIT_RUN = re.compile(r"[0-9]+")


def _run(text: str, at: int) -> int:
    return len(_DIGIT_RUN.match(text, at)[0])


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends, kinds, starts, stops = [0], [], [], []
        for value in batch.column(1):
            for kind, start, end in find_spans(value.as_py() or ""):
                kinds.append(kind)
                starts.append(start)
                stops.append(end)
            ends.append(len(kinds))
        items = pa.StructArray.from_arrays(
            [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(stops, pa.int32())], names=["kind", "start", "end"]
        )
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)], names=["doc_id", "spans"]
        )


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every whole text.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of
    ``(kind, start, end)`` in code points, end exclusive, ordered by kind as
    listed in KINDS, then start.  A null or empty text has no spans.  Other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_find, f"doc_id long, spans {_SPANS}")


def _mask(kinds: tuple[str, ...]):
    @F.pandas_udf("string")
    def masked(texts):
        def one(text):
            if text is None:
                return None
            out, at = [], 0
            for start, end, kind in sorted((s, e, k) for k, s, e in find_spans(text) if k in kinds):
                if end > at:
                    out += [text[at : max(at, start)], f"[{kind.upper()}]" if start >= at else ""]
                    at = end
            return "".join([*out, text[at:]])

        return texts.map(one)

    return masked


def mask_personal_data(docs: DataFrame, text_col: str = "text", kinds: tuple[str, ...] = BASE_KINDS + ("account",)) -> DataFrame:
    """Replace each span of personal data by its kind in square brackets; null texts stay null, other columns stay as they are."""
    return docs.withColumn(text_col, _mask(kinds)(F.col(text_col)))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many emails, addresses, card and phone numbers each document holds, where they are, and a digest of the places."""
    found = personal_spans(read_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
