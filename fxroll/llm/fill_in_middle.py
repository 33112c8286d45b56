"""Texts rearranged for fill-in-the-middle training, and put back.

A text is cut into prefix, middle and suffix, each marked by a sentinel. The
blocks change places in the text's own buffer: reversing two neighbouring blocks
one by one and then both together exchanges them, and the same step undoes it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxroll.llm.shingles import WHITE_SPACE

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Texts that stay as they are, and those whose output starts with the prefix or with the suffix.
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def unit_ends(raw: bytes) -> np.ndarray:
    """Where the units of a text end: words with the white space before them, and white space at the end."""
    if not raw:
        return np.empty(0, np.int64)
    space = WHITE_SPACE[np.frombuffer(raw, np.uint8)]
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(raw)) if space[-1] else ends


def _exchange(buffer: bytearray, start: int, middle: int) -> None:
    """Swap the blocks ``start:middle`` and ``middle:`` of the buffer by three reversals."""
    view = np.frombuffer(buffer, np.uint8)
    for block in view[start:middle], view[middle:], view[start:]:
        block[:] = block[::-1]


def rearranged(raw: bytes, first: int, last: int, form: str) -> bytes:
    """The text with its prefix ending at byte ``first`` and its middle at byte ``last``, in the order of ``form``."""
    buffer = bytearray(raw)
    for at, sentinel in (last, SUFFIX), (first, MIDDLE), (0, PREFIX):
        buffer[at:at] = sentinel
    suffix = last + len(PREFIX) + len(MIDDLE)
    _exchange(buffer, 0 if form == SUFFIX_FIRST else first + len(PREFIX), suffix)
    return bytes(buffer)


def restored(output: bytes, form: str) -> bytes:
    """The text that :func:`rearranged` was given; it must hold no sentinel itself."""
    buffer = bytearray(output)
    if form == SUFFIX_FIRST:
        _exchange(buffer, 0, buffer.index(PREFIX))
    else:
        _exchange(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE))
    for sentinel in SUFFIX, MIDDLE, PREFIX:
        at = buffer.index(sentinel)
        del buffer[at : at + len(sentinel)]
    return bytes(buffer)


def _characters(raw: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80))


def rearrange_texts(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, share: int = 50, suffix_first: int = 80
) -> DataFrame:
    """Add ``fim``: a struct of ``form``, ``units``, ``prefix_chars``, ``middle_chars`` and ``output``.

    A hash of seed and key decides each document's form and cuts, so a rerun
    gives the same. ``share`` percent of the texts are rearranged, and
    ``suffix_first`` percent of those start with the suffix. Empty texts and those
    that hold a sentinel stay plain: the output is the text, and no lengths are
    given. A null text or key counts as empty, and rows with equal keys get equal
    draws. An existing column ``fim`` is replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")

    whole = F.coalesce(F.col(text), F.lit(""))
    marked = [F.contains(whole, F.lit(s.decode())) for s in (PREFIX, SUFFIX, MIDDLE)]
    form = (
        F.when((whole == "") | marked[0] | marked[1] | marked[2] | (draw(2) % 100 >= share), PLAIN)
        .when(draw(3) % 100 < suffix_first, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )

    @F.udf("units long, prefix_chars long, middle_chars long, output binary")
    def cut(raw, one, other, form):
        ends = unit_ends(raw)
        if form == PLAIN:
            return len(ends), None, None, None
        first, last = (int(ends[k - 1]) if k else 0 for k in sorted((one % (len(ends) + 1), other % (len(ends) + 1))))
        return len(ends), _characters(raw[:first]), _characters(raw[first:last]), rearranged(raw, first, last, form)

    made = docs.withColumn("fim", F.struct(form.alias("form"), cut(whole.cast("binary"), draw(0), draw(1), form).alias("cut")))
    return made.withColumn("fim", F.struct(
        "fim.form", "fim.cut.units", "fim.cut.prefix_chars", "fim.cut.middle_chars",
        F.when(F.col("fim.form") == PLAIN, whole).otherwise(F.col("fim.cut.output").cast("string")).alias("output")))


def restore_texts(rearranged_docs: DataFrame) -> DataFrame:
    """Add ``restored``: the text rebuilt from ``fim.output`` and ``fim.form`` alone."""
    moved = F.when(F.col("fim.form") != PLAIN, F.col("fim.output").cast("binary"))
    back = F.udf(lambda output, form: None if output is None else restored(output, form), "binary")
    return rearranged_docs.withColumn("restored", F.coalesce(back(moved, "fim.form").cast("string"), "fim.output"))
