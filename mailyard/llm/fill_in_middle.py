"""Fill-in-the-middle examples: texts cut in two places and put in another order.

Every byte of a text belongs to a class that says which units begin there: a character, a
word, a line. A wavelet matrix over these classes counts the units of a text and finds the
byte at which a unit begins, so both cuts are found without decoding the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailyard.llm.text_arrays import NOT_SPACE, text_blocks, with_columns
from mailyard.llm.wavelet import WaveletMatrix

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Classes of bytes: inside a character, or the first byte of a character that begins no more, a word, a line, or both.
CLASS_BITS, WITHIN, CHARACTER, WORD, LINE, WORD_AND_LINE = 3, 0, 1, 2, 3, 4
UNITS = {"character": (CHARACTER, WORD, LINE, WORD_AND_LINE), "word": (WORD, WORD_AND_LINE), "line": (LINE, WORD_AND_LINE)}
_NEW = "form string, n_units bigint, prefix_units bigint, middle_units bigint, output string"
_TEXT, _PLAN = "text to cut", "how to cut"


def unit_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of each byte. A text's first byte begins a word and a line."""
    classes = np.where((data & 0xC0) == 0x80, WITHIN, CHARACTER).astype(np.uint8)
    if len(data):
        wordy = NOT_SPACE[data]
        classes[1:][wordy[1:] & ~wordy[:-1]] = WORD
        after_break = np.flatnonzero(data[:-1] == ord("\n")) + 1
        classes[after_break] = np.where(classes[after_break] == WORD, WORD_AND_LINE, LINE)
        begins = offsets[:-1]
        classes[begins[begins < offsets[1:]]] = WORD_AND_LINE
    return classes


def _rearranged(text: bytes, form: str, a: int, b: int) -> bytes:
    prefix, suffix = PREFIX.encode() + text[:a], SUFFIX.encode() + text[b:]
    both = prefix + suffix if form == "psm" else suffix + prefix
    return both + MIDDLE.encode() + text[a:b]


def _cut(schema: StructType, keep: list[str], unit: str):
    arrow, units = to_arrow_schema(schema), UNITS[unit]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, _TEXT):
            form, one, two = (rows.column(_PLAN).field(k) for k in range(3))
            matrix = WaveletMatrix(unit_classes(data, offsets), CLASS_BITS)
            borders = matrix.count(units, offsets)
            n = np.diff(borders)
            draws = np.sort(np.stack([one.to_numpy() % (n + 1), two.to_numpy() % (n + 1)]), axis=0)
            first, second = (matrix.find(units, k, offsets[:-1], offsets[1:]) for k in draws)
            flat, forms = data.tobytes(), form.to_pylist()
            output = [
                flat[x:y] if f == "plain" else _rearranged(flat[x:y], f, a - x, b - x)
                for f, x, y, a, b in zip(forms, offsets[:-1].tolist(), offsets[1:].tolist(), first.tolist(), second.tolist(), strict=True)
            ]
            plain = np.array([f == "plain" for f in forms], bool)
            yield with_columns(
                rows, keep, arrow, form=form, n_units=n, prefix_units=pa.array(draws[0], mask=plain),
                middle_units=pa.array(draws[1] - draws[0], mask=plain), output=pa.array(output, pa.binary()),
            )

    return cut


def fill_in_middle(
    documents: DataFrame, unit: str = "character", key: str = "doc_id", seed: int = 1, plain_share: int = 10, spm_share: int = 20
) -> DataFrame:
    """The documents' other columns, then form, n_units, prefix_units, middle_units and output.

    A text of n units is cut before two of them, or at its end, each of the n + 1 places
    being as likely. Form ``psm`` is prefix, suffix, middle and ``spm`` is suffix, prefix,
    middle, each part behind its marker. ``spm_share`` in a hundred of the texts cut are
    ``spm``; ``plain_share`` in a hundred stay as they are (``plain``), as do empty texts and
    those that hold a marker. Units are characters (code points), words or lines; a text
    begins a word and a line even if it begins with a blank.

    Draws hang on ``seed`` and ``key`` alone, so equal keys draw alike and a rerun gives the
    same. A null key draws as an empty one, a null text is empty. Columns of the documents
    with the new names are replaced.
    """
    schema = StructType.fromDDL(_NEW)
    keep = [c for c in documents.columns if c != "text" and c not in schema.fieldNames()]
    schema = StructType([*(documents.schema[c] for c in keep), *schema.fields])
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (
        F.when((text == "") | marked | (draw(2) % 100 >= 100 - plain_share), "plain")
        .when(draw(3) % 100 < spm_share, "spm")
        .otherwise("psm")
    )
    plan = F.struct(form.alias("form"), draw(0).alias("one"), draw(1).alias("two"))
    return documents.select(*keep, text.alias(_TEXT), plan.alias(_PLAN)).mapInArrow(_cut(schema, keep, unit), schema)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given. No marker can arise where a part meets one, so splitting is safe."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
