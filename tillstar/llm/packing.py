"""Pack documents into training sequences using online, bounded-space best-fit bin packing.

Each task streams its documents through a fixed number of open windows (bins). A document goes into the window it fits
most tightly. If it fits none, the fullest window is emitted to make room. Only the windows that are still open when
the tasks finish are shuffled, and they are then merged using the same algorithm.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import chain, islice
from math import ceil
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, inline, substring, transform
from pyspark.sql.pandas.types import from_arrow_schema

from tillstar.llm.tokenizing import ID_TYPE, Encoder
from tillstar.operators.joins import union_all
from tillstar.sources.scratch import materialize

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_WINDOWS_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "used": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
        "open": pa.bool_(),
    }
)
_IDS_PER_BATCH = 2**20
#: The number of upstream tasks whose open windows are combined by one merge task.
_FAN_IN = 128


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. A gap larger than ``max_padding`` is filled by splitting the next document."""

    length: int = 4096
    open_windows: int = 32
    max_padding: int = 16
    pad_id: int = 0

    def __post_init__(self):
        if self.length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(
                f"{self} needs a positive length, an open window and no negative padding"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize (doc_id, text) rows, append ``end_id`` to each, and pack every token into exactly one sequence.

    Returns one row per sequence: a unique ``sequence_id``; ``ids``, padded to full length, as little-endian unsigned
    32-bit integers; ``used``, the token count before padding; and ``pieces``, each with its ``doc_id``, ``start`` in
    that document, ``length``, the document's ``doc_tokens``, and ``offset`` in the sequence. At most one sequence is
    padded by more than ``packing.max_padding``.

    A null or empty text produces only ``end_id``, and a long text spans several sequences. All rows are packed,
    including duplicates and those with a null doc_id. Ties go to the least recently updated window. Empty input
    produces no sequences.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_path, end_id)
    schema = from_arrow_schema(_WINDOWS_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _pack_best_fit(_tokenize_documents(encoder, batches), packing),
            packing,
            level=0,
        )

    # Packing depends on row order, so materialize each level before the next one reads its open windows.
    levels = [
        materialize(docs.select("doc_id", "text").mapInArrow(pack_partition, schema))
    ]
    while num_open := (open_windows := levels[-1].where("open")).count():
        num_tasks = ceil(num_open / (packing.open_windows * _FAN_IN))
        merge = partial(
            _merge_open_windows, packing=packing, level=len(levels), last=num_tasks == 1
        )
        sorted_windows = open_windows.repartition(num_tasks).sortWithinPartitions(
            desc("used"), "sequence_id"
        )
        levels.append(materialize(sorted_windows.mapInArrow(merge, schema)))
    return union_all(levels).where(~col("open")).drop("open")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per piece, each with its slice of the sequence's ``ids``."""
    bytes_per_id = ID_TYPE.itemsize
    pieces_with_ids = transform(
        "pieces",
        lambda piece: piece.withField(
            "ids",
            substring(
                "ids",
                piece["offset"] * bytes_per_id + 1,
                piece["length"] * bytes_per_id,
            ),
        ),
    )
    return sequences.select("sequence_id", inline(pieces_with_ids))


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


@dataclass
class _Window:
    free: int
    pieces: list[_Piece] = field(default_factory=list)

    def take(self, piece: _Piece) -> _Piece:
        """Add as much of ``piece`` as fits, and return the remainder."""
        # Copy the slice: a view would keep the whole batch's ids in memory for as long as the window is open.
        head = piece.ids[: self.free].copy()
        self.pieces.append(piece._replace(ids=head))
        self.free -= len(head)
        return piece._replace(start=piece.start + len(head), ids=piece.ids[len(head) :])


def _pack_best_fit(
    pieces: Iterable[_Piece], packing: PackingConfig
) -> Iterator[tuple[_Window, bool]]:
    """Pack ``pieces`` and yield (window, is_open) pairs: each window as it closes, then those still open."""
    free_space = attrgetter("free")
    open_windows: list[_Window] = []
    for piece in pieces:
        while size := len(piece.ids):
            best_fit_index = bisect_left(open_windows, size, key=free_space)
            if best_fit_index < len(open_windows):
                window = open_windows.pop(best_fit_index)
            elif size >= packing.length or len(open_windows) < packing.open_windows:
                window = _Window(packing.length)
            elif open_windows[0].free > packing.max_padding:
                window = open_windows.pop(0)
            else:
                yield open_windows.pop(0), False
                window = _Window(packing.length)
            piece = window.take(piece)
            if window.free:
                insort(open_windows, window, key=free_space)
            else:
                yield window, False
    for window in open_windows:
        yield window, True


def _tokenize_documents(
    encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[_Piece]:
    for doc_ids, ids, offsets in encoder.encode(batches):
        for doc_id, token_ids in zip(
            doc_ids.to_pylist(), np.split(ids, offsets[1:-1]), strict=True
        ):
            yield _Piece(doc_id, len(token_ids), 0, token_ids)


def _merge_open_windows(
    batches: Iterator[pa.RecordBatch], packing: PackingConfig, level: int, last: bool
) -> Iterator[pa.RecordBatch]:
    windows = _pack_best_fit(_unpack_pieces(batches), packing)
    return _to_record_batches(
        _flush_open_windows(windows, packing) if last else windows, packing, level
    )


def _unpack_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
    for window in chain.from_iterable(batch.to_struct_array() for batch in batches):
        ids = np.frombuffer(window["ids"].as_buffer(), ID_TYPE)
        for piece in window["pieces"].as_py():
            yield _Piece(
                piece["doc_id"],
                piece["doc_tokens"],
                piece["start"],
                ids[piece["offset"] :][: piece["length"]],
            )


def _flush_open_windows(
    windows: Iterable[tuple[_Window, bool]], packing: PackingConfig
) -> Iterator[tuple[_Window, bool]]:
    """Repack the open windows sequentially and close them, so that only the last can exceed ``max_padding``."""
    pending_pieces = []
    for window, is_open in windows:
        if is_open:
            pending_pieces.append(window.pieces)
        else:
            yield window, False
    for window, _ in _pack_best_fit(
        chain.from_iterable(pending_pieces), replace(packing, open_windows=1)
    ):
        yield window, False


def _to_record_batches(
    windows: Iterable[tuple[_Window, bool]], packing: PackingConfig, level: int
) -> Iterator[pa.RecordBatch]:
    first_id = level << 56 | TaskContext.get().partitionId() << 32
    rows = (
        _window_to_row(window, packing) | {"sequence_id": sequence_id, "open": is_open}
        for sequence_id, (window, is_open) in enumerate(windows, first_id)
    )
    while batch := list(islice(rows, ceil(_IDS_PER_BATCH / packing.length))):
        yield pa.RecordBatch.from_pylist(batch, _WINDOWS_SCHEMA)


def _window_to_row(window: _Window, packing: PackingConfig) -> dict:
    ids = np.full(packing.length, packing.pad_id, ID_TYPE)
    pieces = []
    used = 0
    for piece in window.pieces:
        ids[used : used + len(piece.ids)] = piece.ids
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, used)
        )
        used += len(piece.ids)
    return {"used": used, "ids": ids.tobytes(), "pieces": pieces}
