"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Spans that pass a format and its check (a number's length, a card's check digit) are
always found. Besides, broad generators propose further spans, which may overlap:
addresses spelled out, numbers without a country code or with odd blanks. Boosted
trees judge these candidates by format and context. They learn from checked spans
rewritten into the looser forms, in their own context, and from spans known to be
something else; candidates of unknown nature are never taken for counterexamples.
For each kind the threshold is the least at which the chosen examples of a held-out
half are right in ``precision`` of cases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import utf8_bytes

KINDS = ("email", "ip", "card", "phone")
LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match starts at the first digit of a run, and runs are never given back: linear on long numbers.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SPELLED = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}(?: ?@ ?| ?[(\[]at[)\]] ?| at )[\w-]{1,64}(?:(?:\.| ?[(\[]dot[)\]] ?| dot )[\w-]{2,32})+")
NUMBER = re.compile(r"[+(]{0,2}[0-9](?:[ ().-]{0,3}[0-9])+")
PREFIX = re.compile(r"\+[0-9]{1,3}[ .-]+|\+[0-9]{1,3}(?=\()")
WORD = re.compile(r"([^\W\d_]+)\W*$")
HINTS = {"email": ("mail",), "ip": ("ip", "host", "server"), "card": ("card", "visa", "pay"), "phone": ("phone", "tel", "call", "fax")}
SPANS = "array<struct<kind: int, start: int, end: int>>"


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def checked_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of the spans that pass their check, by kind and start."""
    found, done = [], 0
    if "@" in text:
        for match in HOST.finditer(text):
            start = match.start()
            while start > done and text[start - 1] in LOCAL:
                start -= 1
            if start < match.start():
                found.append((0, start, match.end()))
                done = match.end()
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *match.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def candidates(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of every span that may be personal data."""
    # Every form that SPELLED accepts holds one of these marks.
    spans = [(0, *m.span()) for m in SPELLED.finditer(text)] if any(mark in text for mark in ("@", " at ", "(at", "[at")) else []
    for match in NUMBER.finditer(text):
        digits = sum(c.isdigit() for c in match[0])
        if match[0].count(".") == 3 and digits <= 12:
            spans.append((1, *match.span()))
        if 13 <= digits <= 19:
            spans.append((2, *match.span()))
        if 7 <= digits <= 15:
            spans.append((3, *match.span()))
    return spans


def features(kind: int, before: str, span: str, after: str) -> list[float]:
    """Format and context of a span; none of them tells whether it passes its check."""
    before, after = before[-24:], after[:2]
    hint = any(h in before.lower() for h in HINTS[KINDS[kind]])
    shape = [len(span), sum(c.isdigit() for c in span), span.count(" "), span.count("-"), span.count("."), "(" in span or "[" in span, " at " in span, len(set(span))]
    return [float(x) for x in (kind, *shape, hint, before[-1:].isspace(), after[:1].isalnum(), after[:1] in ".,", before[-1:] in "=\"'/#")]


def rewritten(kind: int, before: str, span: str) -> Iterator[tuple[str, str, float]]:
    """Examples made from a checked span, each as the text before it, the span and its label.

    An address is spelled out, and a plain word before it takes the place of its name
    ("look at example.org"). A phone number loses its country code, and its digits
    turn into a date or a plain number. Other kinds stay as they are.
    """
    pick = sum(map(ord, span))
    if kind == 0:
        name, host = span.split("@")
        dot = (".", " dot ", ".", "[dot]")[pick // 4 % 4]
        yield before, name + (" at ", "[at]", " (at) ", " @ ")[pick % 4] + host.replace(".", dot), 1.0
        if word := WORD.search(before):
            yield before[: word.start()], f"{word[1]} at {host}", 0.0
    elif kind == 3:
        national = PREFIX.sub("", span, count=1)
        digits = "".join(c for c in national if c.isdigit())
        if national != span and len(digits) >= 7:
            mark = ("", " ", "-", ".")[pick % 4]
            yield before, mark.join(re.findall("[0-9]+", national)) if mark else national, 1.0
            yield before, (f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}", f"{digits[:2]}.{digits[2:4]}.{digits[4:8]}", digits)[pick % 3], 0.0
    else:
        yield before, span, 1.0


def judged_candidates(text: str, checked: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, list[float], float | None]]:
    """Kind, start, end, features and label of all candidates and examples of a text.

    The label is 1 for personal data, 0 for anything else and None where it is open:
    a candidate is something else when it lies in a checked span of another kind or
    in a longer word or code, or when its digits fail the check of its kind.
    """
    for kind, start, end in checked:
        for before, span, label in rewritten(kind, text[max(0, start - 64) : start], text[start:end]):
            yield kind, start, end, features(kind, before, span, text[end : end + 2]), label
    for kind, start, end in candidates(text):
        over = {k for k, s, e in checked if s < end and start < e}
        if kind in over:
            continue
        span, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 2]
        numbers = re.findall("[0-9]+", span)
        fails = kind == 1 and any(len(n.lstrip("0")) > 3 or int(n) > 255 for n in numbers) or kind == 2 and not luhn("".join(numbers))
        wrong = over or fails or before[-1:].isalnum() or after[:1].isalnum()
        yield kind, start, end, features(kind, before, span, after), 0.0 if wrong else None


def personal_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", precision: float = 0.95) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``checked`` and ``spans``, lists of kind
    (a place in ``KINDS``), start and end in characters. ``spans`` also holds the
    candidates that the trees select, unless they overlap a checked span.

    The trees learn from all examples. Without examples of both outcomes nothing is
    added. A null text holds no spans.
    """
    detect = F.arrow_udf(_detect, f"checked {SPANS}, proposed array<struct<kind: int, start: int, end: int, features: array<double>, label: double>>")
    text = F.col(f"`{text_column}`")
    found = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.xxhash64(F.col(f"`{id_column}`"), text).alias("key"), detect(text).alias("found"))
    found = found.select("doc_id", "key", "found.checked", "found.proposed").checkpoint()
    proposed = found.dropDuplicates(["key"]).select("key", F.inline("proposed"))
    known = weighted_examples(proposed).withColumn("vector", array_to_vector("features")).checkpoint()
    added = proposed.select("key", F.struct("kind", "start", "end").alias("span")).limit(0)
    if known.select("label").distinct().count() == 2:
        fit, held = known.where("not held"), known.where("held")
        model = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="n", maxIter=12, maxDepth=4, seed=1).fit(fit if fit.select("label").distinct().count() == 2 else known)
        sure = vector_to_array("probability")[1]
        scores = model.transform(held).groupBy("kind", F.floor(sure * 50).cast("int").alias("level")).agg(F.sum("n").alias("n"), F.sum(F.col("label") * F.col("n")).alias("right")).collect()
        least = _thresholds([(r.kind, r.level, r.n, r.right) for r in scores], precision)
        chosen = F.floor(sure * 50) >= F.get(F.array(*map(F.lit, least)), F.col("kind"))
        added = model.transform(proposed.where("label is null").drop("label").withColumn("vector", array_to_vector("features"))).where(chosen).select("key", F.struct("kind", "start", "end").alias("span"))
    extra = added.groupBy("key").agg(F.collect_set("span").alias("added"))
    apart = lambda a: ~F.exists("checked", lambda c: (c["start"] < a["end"]) & (a["start"] < c["end"]))
    spans = F.array_sort(F.concat("checked", F.coalesce(F.filter("added", apart), F.array().cast(SPANS))))
    return found.drop("proposed").join(extra, "key", "left").select("doc_id", "checked", spans.alias("spans"))


def weighted_examples(proposed: DataFrame) -> DataFrame:
    """``(kind, features, label, held, n)``: the labelled spans, those that look the same as one row with
    their number ``n``. A hash of each span puts it into the half to learn from or the one ``held`` out."""
    held = F.xxhash64("key", "kind", "start") % 2 != 0
    alike = proposed.where("label is not null").groupBy("kind", "features", "label", held.alias("held")).agg(F.count("*").cast("double").alias("n"))
    return alike.sort("features", "label", "held")


def _thresholds(scores: list[tuple[int, int, float, float]], precision: float) -> list[int]:
    """For each kind the lowest level from which enough candidates are right; 51, above all, for none."""
    least = [51] * len(KINDS)
    for kind in range(len(KINDS)):
        n = right = 0
        for _, level, count, good in sorted((s for s in scores if s[0] == kind), reverse=True):
            n, right = n + count, right + good
            if right >= precision * n:
                least[kind] = level
    return least


def _detect(texts: pa.Array) -> pa.Array:
    data, offsets = utf8_bytes(texts)
    view, checked, proposed = memoryview(data), [], []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        text = str(view[a:b], "utf-8", "replace")
        own = checked_spans(text)
        checked.append([{"kind": k, "start": s, "end": e} for k, s, e in own])
        proposed.append([{"kind": k, "start": s, "end": e, "features": f, "label": label} for k, s, e, f, label in judged_candidates(text, own)])
    span = [("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]
    kinds = [pa.list_(pa.struct(span)), pa.list_(pa.struct([*span, ("features", pa.list_(pa.float64())), ("label", pa.float64())]))]
    return pa.StructArray.from_arrays([pa.array(checked, kinds[0]), pa.array(proposed, kinds[1])], ["checked", "proposed"])
