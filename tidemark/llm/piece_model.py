"""The vocabulary of a SentencePiece model of merge type with byte fallback, read from its file."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import sentencepiece

SPACE = "▁"


@dataclass(frozen=True)
class PieceModel:
    """``proto`` is the model file's content; it is a few hundred kB, so tasks get it whole."""

    proto: bytes

    @cached_property
    def pieces(self) -> list[str]:
        return [self._library.id_to_piece(i) for i in range(self._library.get_piece_size())]

    @cached_property
    def scores(self) -> dict[str, float]:
        """The merge priority of each ordinary piece: the higher, the earlier."""
        lib = self._library
        odd = (lib.is_byte, lib.is_control, lib.is_unknown, lib.is_unused)
        return {p: lib.get_score(i) for i, p in enumerate(self.pieces) if not any(f(i) for f in odd)}

    @cached_property
    def ids(self) -> dict[str, int]:
        return {p: i for i, p in enumerate(self.pieces) if p in self.scores}

    @cached_property
    def byte_ids(self) -> list[int]:
        """The id of the piece that stands for each byte value."""
        return [self._library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.proto)

    def merged(self, text: str) -> list[str]:
        """``text`` (spaces already marked) after all merges, best priority first, leftmost on ties."""
        return self._stages(text)[-1]

    def last_parts(self, text: str) -> list[str]:
        """What stands at the end of ``text`` at some time during its merges."""
        return list(dict.fromkeys(parts[-1] for parts in self._stages(text)))

    def _stages(self, text: str) -> list[list[str]]:
        parts = list(text)
        stages = [parts]
        while len(parts) > 1:
            ranked = [(-s, i) for i in range(len(parts) - 1) if (s := self.scores.get(parts[i] + parts[i + 1])) is not None]
            if not ranked:
                break
            i = min(ranked)[1]
            parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2 :]]
            stages.append(parts)
        return stages


def read_model(path: str) -> bytes:
    """The content of a model file, read where the job is planned."""
    return Path(path).read_bytes()


@lru_cache(maxsize=2)
def piece_model(proto: bytes) -> PieceModel:
    """One parsed model per process and file content."""
    return PieceModel(proto)
