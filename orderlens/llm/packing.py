"""Packing of tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut; every full-length piece is a sequence of its own. The
other pieces are packed by best fit, largest first, and then by local search: pieces move or are
exchanged between the least filled sequences so that the sum of squared fills grows. Full
sequences get fuller and nearly empty ones run dry, until no such step is left.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SEQUENCE_TOKENS = 1024
#: Pieces are packed in groups of about this many. A group leaves at most one poorly filled
#: sequence, so the loss against packing all pieces together is about one in 2,000 sequences.
GROUP_PIECES = 4_000
#: How many fuller sequences a poorly filled one exchanges pieces with before it tries the others.
SEARCH_BINS = 64


def token_pieces(tokens: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut ``(doc_id, ids)`` rows, with ids as 4-byte integers, into pieces of at most ``size`` ids.

    Returns ``doc_id, piece, start, length, ids``. All pieces but the first have ``size`` ids; the
    first has what remains. A row without ids gives no piece.
    """
    n = F.expr("length(ids) div 4")
    pieces = F.expr(f"""
        transform(
            filter(sequence(0L, (n_ids + {size - 1}) div {size}), p -> p * {size} < n_ids),
            p -> named_struct(
                'piece', int(p),
                'start', greatest(0L, n_ids - ((n_ids + {size - 1}) div {size} - p) * {size}),
                'end', n_ids - ((n_ids + {size - 1}) div {size} - p - 1) * {size}))""")
    cut = F.expr("""
        transform(pieces, p -> named_struct(
            'piece', p.piece, 'start', p.start, 'length', p.end - p.start,
            'ids', substring(ids, int(4 * p.start + 1), int(4 * (p.end - p.start)))))""")
    cut_rows = tokens.select("doc_id", "ids", n.alias("n_ids")).select("doc_id", "ids", pieces.alias("pieces"))
    return cut_rows.select("doc_id", F.inline(cut))


class _Bins:
    """Open sequences of one group, found by their free room."""

    def __init__(self, size: int):
        self.size = size
        self.items: list[list[int]] = []
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]
        self.rooms: list[int] = []  # sorted rooms that have a bin

    def _list(self, room: int, b: int) -> None:
        if not self.by_room[room]:
            insort(self.rooms, room)
        self.by_room[room].append(b)

    def add(self, item: int, length: int) -> None:
        """Put an item into the fullest bin that takes it, or into a new one."""
        at = bisect_left(self.rooms, length)
        if at == len(self.rooms):
            self.items.append([item])
            self._list(self.size - length, len(self.items) - 1)
            return
        room = self.rooms[at]
        b = self.by_room[room].pop()
        if not self.by_room[room]:
            del self.rooms[at]
        self.items[b].append(item)
        self._list(room - length, b)


def _step(a: list[int], b: list[int], room: int, lengths: list[int]) -> bool:
    """Make the step that moves most tokens from ``a`` into the fuller ``b``; False if there is none.

    A step moves one item, exchanges one for one, or exchanges two for one. It moves at most
    ``room`` tokens. As ``b`` is at least as full, each step raises the sum of squared fills.
    """
    best, chosen = 0, None
    for i in a:
        if best < lengths[i] <= room:
            best, chosen = lengths[i], ((i,), ())
        for j in b:
            gain = lengths[i] - lengths[j]
            if best < gain <= room:
                best, chosen = gain, ((i,), (j,))
            for k in a:
                if k != i and best < gain + lengths[k] <= room:
                    best, chosen = gain + lengths[k], ((i, k), (j,))
    if chosen is None:
        return False
    out, back = chosen
    a[:] = [i for i in a if i not in out] + list(back)
    b[:] = [j for j in b if j not in back] + list(out)
    return True


def _search(bins: list[list[int]], lengths: list[int], size: int) -> None:
    """Empty the least filled bins into others, in place, while the free room could hold a bin."""
    fill = [sum(lengths[i] for i in items) for items in bins]
    under = sorted((b for b in range(len(bins)) if fill[b] < size), key=fill.__getitem__)
    spare = sum(size - fill[b] for b in under)
    for n, a in enumerate(under):
        if spare < size:
            break  # no packing has fewer bins
        moved = True
        while moved and bins[a]:
            moved = False
            for tried, b in enumerate(under[n + 1 :]):
                if moved and tried >= SEARCH_BINS:
                    break
                while bins[a] and fill[a] <= fill[b] < size and _step(bins[a], bins[b], size - fill[b], lengths):
                    fill[a], fill[b] = (sum(lengths[i] for i in bins[x]) for x in (a, b))
                    moved = True
        if not bins[a]:
            spare -= size


def pack_lengths(lengths: list[int], size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it for each length; bins are numbered from 0 without gaps."""
    bins = _Bins(size)
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        bins.add(i, lengths[i])
    _search(bins.items, lengths, size)
    bin_of, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for b, items in enumerate(filter(None, bins.items)):
        at = 0
        for i in items:
            bin_of[i], offset[i] = b, at
            at += lengths[i]
    return bin_of, offset


def pack_pieces(pieces: DataFrame, keys: tuple[str, ...] = ("doc_id", "piece"), size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``size`` tokens.

    Each sequence holds its rows without gaps from offset 0 and never more than ``size`` tokens.
    Repeated rows are packed one by one, and other columns are kept. ``pieces`` is read twice
    (once to count it), so pass a written table without the token ids. The rows are dealt into
    groups of about ``GROUP_PIECES`` by a hash of ``keys``; a task packs one group at a time.
    """
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    dealt = pieces.select(F.struct(*pieces.columns).alias("row"), F.pmod(F.xxhash64(*keys), F.lit(groups)).alias("group"))

    def pack(table: pa.Table) -> pa.Table:
        lengths = pc.struct_field(table.column("row"), "length").to_pylist()
        bins, offsets = pack_lengths(lengths, size)
        first = table.column("group")[0].as_py() << 32
        return pa.table({"row": table.column("row"), "sequence_id": bins + first, "offset": offsets})

    schema = StructType([dealt.schema["row"], StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return dealt.groupBy("group").applyInArrow(pack, schema).select("row.*", "sequence_id", "offset")
