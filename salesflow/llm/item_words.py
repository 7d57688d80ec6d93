"""Words of documents and of query items, and items in blocks that fit a task."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

_UPPER = range(ord("A"), ord("Z") + 1)
#: A-Z lower-cased, other ASCII than letters and digits made a space; all bytes of non-ASCII letters stay.
_TABLE = bytes(b + 32 if b in _UPPER else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased; null has none."""
    return (text or "").encode().translate(_TABLE).split()


def item_blocks(items: DataFrame, most_words: int) -> Iterator[list[tuple]]:
    """The items as (item_id, words), in blocks of at most ``most_words`` words unless one item has more.

    Only one block is held at a time. Items without words come too.
    """
    block, size = [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        words = words_of(text)
        if block and size + len(words) > most_words:
            yield block
            block, size = [], 0
        block.append((item_id, words))
        size += len(words)
    yield block
