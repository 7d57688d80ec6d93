"""SentencePiece encoding and decoding of whole texts.

No piece of the vocabulary crosses from a word into the next whitespace marker, so a text falls into
marked words (markers, then everything up to the next marker) that are segmented independently. Each
task keeps a table of the distinct marked words it has met, segments each of them once, and joins the
ids back in text order.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from salesflow.llm.staging import map_rows

MARK = "▁"
#: Marked words a task remembers before it starts its table anew. Only speed depends on it.
TABLE_ROWS = 300_000


class WordTable:
    """Ids and decoded text of marked words, segmented on first sight."""

    def __init__(self, model_file: str, rows: int = TABLE_ROWS):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        crossing = [p for p in pieces if re.search(f"[^{MARK}]{MARK}", p)]
        if crossing:
            raise ValueError(f"pieces cross whitespace markers: {crossing[:5]}")
        # A line feed outside every piece is always spelled in bytes, so a word can end there too.
        cut = "" if any("\n" in p for p in pieces) else "\n"
        self.words = re.compile(f"{MARK}+[^{MARK}{cut}]*" + (f"|{cut}+[^{MARK}{cut}]*" if cut else ""))
        self.lead = self.model.encode("a")
        self.rows, self.table = rows, {}

    def segment(self, word: str) -> tuple[int, str, str]:
        """Number of ids, the ids joined by commas, and the decoded text of one marked word."""
        if word[0] == MARK:
            # The encoder puts one marker in front of its input by itself.
            ids = self.model.encode(word[1:].replace(MARK, " ")) if len(word) > 1 else [self.model.piece_to_id(MARK)]
        else:
            ids = self.model.encode(word)[1:]
        text = self.model.decode(self.lead + ids)[1:]
        return len(ids), ",".join(map(str, ids)), text

    def encode(self, text: str) -> tuple[int, str, str]:
        """Number of ids, the ids joined by commas, and the decoded text of a whole text."""
        if not text:
            return 0, "", ""
        table = self.table
        if len(table) > self.rows:
            table.clear()
        found = []
        for word in self.words.findall(MARK + text.replace(" ", MARK)):
            entry = table.get(word)
            if entry is None:
                entry = table[word] = self.segment(word)
            found.append(entry)
        counts, ids, texts = zip(*found)
        return sum(counts), ",".join(ids), "".join(texts)[1:]


def encode_documents(docs: DataFrame, model_file: str | None = None, with_ids: bool = False) -> DataFrame:
    """Token count and digests of ids and decoded text for each row of ``docs(doc_id, text)``.

    Null texts count as empty (no ids). Repeated rows and null ids are kept as they come. With
    ``with_ids`` the ids themselves (comma-joined) and the decoded text follow. ``model_file`` defaults
    to ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``.
    """

    def encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        table = WordTable(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        for doc_id, text in rows:
            n, ids, decoded = table.encode(text or "")
            yield (doc_id, n, hashlib.sha256(ids.encode()).hexdigest(),
                   hashlib.sha256(decoded.encode()).hexdigest(), *((ids, decoded) if with_ids else ()))

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_rows(docs.select("doc_id", "text"), encode,
                    schema + (", ids string, decoded string" if with_ids else ""), rows_out=2_000)
