"""SentencePiece encoding of texts of any length, and decoding.

A text that fits one chunk is encoded by the tokeniser.  Giant texts are cut at
fixed places, wherever these fall, and still get the ids that the whole text
has.  That works because merging is local: a row of pieces is the tokeniser's
result exactly if each two neighbours are what the tokeniser makes of their
joint text.  So encoding is a search for the best path through a lattice of
pieces in which a step costs nothing or is impossible (0 or minus infinity in
max-plus arithmetic).

The state at a cut is the piece that reaches it: where the piece ends, and
which one it is.  Each chunk finds on its own which states at its end follow
from which at its start, its transfer matrix.  The matrices are multiplied along
the document, which fixes one state per cut, and each chunk then traces its own
pieces back.
"""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import cut_lineage, texts
from pitwall.llm.tokens import piece_tokenizer, tokenizer_folder

SPACE = "▁"
FIRST_BYTE = 3  # id of the piece for byte 0
State = tuple[int, int]  # where a piece ends, and its id
ORIGIN = -1  # stands in for a piece before the first


class PieceLattice:
    """Steps between pieces.  Characters without a piece have the id ``-2 - code point`` until they become bytes."""

    def __init__(self, folder: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(piece_tokenizer(folder).serialized_model_proto())
        model.normalizer_spec.add_dummy_prefix = False
        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString()).encode
        self.pieces = [p.piece for p in model.pieces]
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (1, 4)}  # normal, user-defined
        self.longest = max(map(len, self.ids))
        self.fits = cache(self._fits)

    def _fits(self, before: int, piece: int) -> bool:
        if piece < 0 or before < ORIGIN:
            return True
        parts = [piece] if before == ORIGIN else [before, piece]
        return self.encode("".join(self.pieces[i] for i in parts)) == parts

    def length(self, piece: int) -> int:
        return 1 if piece < 0 else len(self.pieces[piece])

    def states(self, text: str, cut: int) -> list[State]:
        """Every piece that starts before ``cut`` and ends there or later."""
        found = []
        for end in range(cut, min(len(text), cut + self.longest - 1) + 1):
            for start in range(max(0, end - self.longest), cut):
                piece = self.ids.get(text[start:end], -2 - ord(text[start]) if end - start == 1 else None)
                if piece is not None:
                    found.append((end, piece))
        return found

    def follow(self, text: str, entry: State, stop: int, known: list[dict[int, int]] = ()) -> dict[int, int]:
        """The last piece of the one valid path from ``entry`` to each later place up to ``stop``.

        Paths soon meet; once this one has run along a ``known`` one for longer
        than any piece, the rest is the same.
        """
        last, alike, start, ids, fits = {entry[0]: entry[1]}, [0] * len(known), entry[0], self.ids, self.fits
        for end in range(start + 1, stop + 1):
            for at in range(end - 1, max(start, end - self.longest) - 1, -1):
                if (before := last.get(at)) is None:
                    continue
                piece = ids.get(text[at:end], -2 - ord(text[at]) if end - at == 1 else None)
                if piece is not None and fits(before, piece):
                    last[end] = piece
                    break
            for i, path in enumerate(known):
                alike[i] = alike[i] + 1 if path.get(end) == last.get(end) else 0
                if alike[i] > self.longest:
                    return last | {k: v for k, v in path.items() if k > end}
        return last

    def transfer(self, text: str, entries: list[State], cut: int) -> list[tuple[State, State]]:
        """The pairs of states at the start and at ``cut`` that a valid path joins."""
        known, pairs, stop = [], [], min(len(text), cut + self.longest - 1)
        for entry in entries:
            path = self.follow(text, entry, stop, known)
            known = [*known, path][:4]
            pairs += [(entry, (end, path[end])) for end in range(max(cut, entry[0]), stop + 1)
                      if end in path and end - self.length(path[end]) < cut]
        return pairs

    def trace(self, text: str, entry: State, leave: State) -> list[int]:
        """Ids of the pieces behind ``entry`` up to ``leave``."""
        path, end, ids = self.follow(text, entry, leave[0]), leave[0], []
        while end > entry[0]:
            piece = path[end]
            ids += [piece] if piece >= 0 else [FIRST_BYTE + b for b in reversed(chr(-2 - piece).encode("utf-8"))]
            end -= self.length(piece)
        return ids[::-1]


@cache
def lattice(folder: str) -> PieceLattice:
    """One lattice per process."""
    return PieceLattice(folder)


@cache
def piece_bytes(folder: str) -> list[bytes]:
    model = piece_tokenizer(folder)
    return [bytes([i - FIRST_BYTE]) if model.is_byte(i) else model.id_to_piece(i).replace(SPACE, " ").encode("utf-8")
            for i in range(model.get_piece_size())]


def decode(ids: np.ndarray, folder: str) -> str:
    """The text that ``ids`` stand for, with the space that the tokeniser puts in front."""
    table = piece_bytes(folder)
    return b"".join([table[i] for i in ids.tolist()]).decode("utf-8")


def choose_states(matrices: pd.DataFrame) -> pd.DataFrame:
    """One entry and one exit per chunk of a document: the path from its start to its end.

    ``matrices`` holds a row per joined pair of states, positions counted from
    the chunk's own start.
    """
    names = ["entry_end", "entry_piece", "exit_end", "exit_piece"]
    steps = [(k, [((r[0], r[1]), (r[2], r[3])) for r in rows[names].itertuples(index=False)], int(rows["size"].iloc[0]))
             for k, rows in matrices.groupby("chunk")]
    reached, open_states = [], {(0, ORIGIN)}
    for _, pairs, size in steps:
        reached.append(open_states)
        open_states = {(end - size, piece) for entry, (end, piece) in pairs if entry in open_states}
    (goal,) = open_states
    chosen = []
    for (k, pairs, size), start in zip(reversed(steps), reversed(reached), strict=True):
        leave = goal[0] + size, goal[1]
        (goal,) = {entry for entry, end in pairs if end == leave and entry in start}
        chosen.append((k, *goal, *leave))
    return pd.DataFrame(chosen, columns=["chunk", *names])


def encode_pieces(documents: DataFrame, chunk: int = 1 << 16, tokenizers: str | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, chunk, text, ids``: the ids of every document, in one row or, beyond ``chunk`` characters, several.

    ``text`` is the part that a row's ids decode to; ids and texts of a
    document's rows, in order of ``chunk``, make up the whole.  NULL and empty
    texts have no ids.  Rows that repeat an id and a text are encoded each by
    itself.  ``chunk`` must be longer than any piece.
    """
    folder = tokenizer_folder(tokenizers)
    margin = lattice(folder).longest
    docs = texts(documents, id_col, text_col)
    kind = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, chunk int, text string, ids array<int>"

    def whole(batches):
        encode = piece_tokenizer(folder).encode
        for batch in batches:
            for start in range(0, len(batch), 256):  # few rows at a time: ids take more room than texts
                rows = batch.iloc[start:start + 256]
                ids = [np.array(encode(text), np.int32) for text in rows["text"]]
                yield pd.DataFrame({"doc_id": rows["doc_id"].values, "chunk": 0, "text": rows["text"].values, "ids": ids})

    small = docs.where(F.length("text") <= chunk).mapInPandas(whole, result)

    # Chunks overlap by the longest piece on both sides.
    size = F.length("marked")
    giant = (docs.where(F.length("text") > chunk)
                 .select("doc_id", F.monotonically_increasing_id().alias("row"),
                         F.concat(F.lit(SPACE), F.translate("text", " ", SPACE)).alias("marked"))
                 .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.ceil(size / chunk).cast("int") - 1)))
                 .select("doc_id", "row", "chunk", F.least(F.lit(chunk), size - F.col("chunk") * chunk).alias("size"),
                         F.when(F.col("chunk") == 0, 0).otherwise(margin).alias("lead"),
                         F.substring("marked", F.greatest(F.lit(1), F.col("chunk") * chunk - margin + 1),
                                     F.lit(chunk + 2 * margin)).alias("part")))
    giant = cut_lineage(giant.repartition("row", "chunk"))

    def matrices(batches):
        for rows in batches:
            found = []
            for r in rows.itertuples():
                steps, text, cut = lattice(folder), r.part, r.lead + r.size
                entries = steps.states(text, r.lead) if r.chunk else [(0, ORIGIN)]
                found += [(r.row, r.chunk, r.size, a - r.lead, b, c - r.lead, d)
                          for (a, b), (c, d) in steps.transfer(text, entries, cut)]
            yield pd.DataFrame(found, columns=["row", "chunk", "size", "entry_end", "entry_piece", "exit_end", "exit_piece"])

    def path(rows):
        return choose_states(rows).assign(row=rows["row"].iloc[0])

    def traced(batches):
        for rows in batches:
            ids = [np.array(lattice(folder).trace(r.part, (r.entry_end + r.lead, r.entry_piece),
                                                  (r.exit_end + r.lead, r.exit_piece)), np.int32) for r in rows.itertuples()]
            said = [r.part[r.entry_end + r.lead:r.exit_end + r.lead].replace(SPACE, " ")[r.chunk == 0:] for r in rows.itertuples()]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "chunk": rows["chunk"], "text": said, "ids": ids})

    states = "entry_end long, entry_piece long, exit_end long, exit_piece long"
    ways = (giant.mapInPandas(matrices, f"row long, chunk int, size long, {states}")
                 .groupBy("row").applyInPandas(path, f"chunk int, {states}, row long"))
    return small.unionByName(giant.join(ways, ["row", "chunk"]).mapInPandas(traced, result))


def encoded_documents(documents: DataFrame, tokenizers: str | None = None, chunk: int = 1 << 16) -> DataFrame:
    """Encodes all documents and reads them back: ids and characters per row, a checksum, and whether the text returned."""
    folder = tokenizer_folder(tokenizers)

    def check(batches):
        for rows in batches:
            back = [decode(ids, folder) == (" " + text if text and not k else text)
                    for k, text, ids in zip(rows["chunk"], rows["text"], rows["ids"], strict=True)]
            yield pd.DataFrame({
                "doc_id": rows["doc_id"], "chunk": rows["chunk"], "n_ids": rows["ids"].map(len), "n_chars": rows["text"].map(len),
                "ids_crc32": [zlib.crc32(np.asarray(i, "<u4").tobytes()) for i in rows["ids"]], "round_trip": back})

    pieces = encode_pieces(documents, chunk, tokenizers)
    kind = pieces.schema["doc_id"].dataType.simpleString()
    return pieces.mapInPandas(check, f"doc_id {kind}, chunk int, n_ids long, n_chars long, ids_crc32 long, round_trip boolean")
