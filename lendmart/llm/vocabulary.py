"""Byte-level BPE vocabularies, loaded from tiktoken rank files or `tokenizers` JSON files."""

import base64
import json
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np

from lendmart.llm.arrays import Ragged, lengths_to_offsets
from lendmart.llm.merge_waves import MergeWaves


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, the token id of each single byte, and ``(left, right, merged)`` merges in rank order."""

    tokens: Ragged
    byte_ids: np.ndarray
    merges: np.ndarray

    def __len__(self) -> int:
        return len(self.tokens)

    @cached_property
    def waves(self) -> MergeWaves:
        return MergeWaves(self.merges, self.tokens.lengths)

    @classmethod
    def from_merges(
        cls, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ) -> "Vocabulary":
        """Build a vocabulary. Every byte needs an id, and a merge may only combine bytes or earlier merge results."""
        known_tokens = {bytes([byte]) for byte in range(256)}
        if not known_tokens <= ids.keys():
            raise ValueError("the vocabulary lacks some single bytes")
        for left, right in merges:
            if (
                left not in known_tokens
                or right not in known_tokens
                or left + right in known_tokens
            ):
                raise ValueError(
                    f"the merge of {left!r} and {right!r} is out of rank order"
                )
            known_tokens.add(left + right)
        tokens = [b""] * (max(ids.values()) + 1)
        for token, token_id in ids.items():
            tokens[token_id] = token
        return cls(
            Ragged(
                np.frombuffer(b"".join(tokens), np.uint8),
                lengths_to_offsets(np.array([len(token) for token in tokens])),
            ),
            np.array([ids[bytes([byte])] for byte in range(256)], np.int32),
            np.array(
                [(ids[left], ids[right], ids[left + right]) for left, right in merges],
                np.int32,
            ).reshape(-1, 3),
        )

    @classmethod
    def from_tiktoken(cls, path: str) -> "Vocabulary":
        """Load a tiktoken rank file. It lists no merges, so each is recovered as the last step of encoding a token."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        merged_tokens = sorted(
            (token for token in ranks if len(token) > 1), key=ranks.get
        )
        return cls.from_merges(
            ranks, [_last_merge(token, ranks) for token in merged_tokens]
        )

    @classmethod
    def from_tokenizer_json(cls, path: str) -> "Vocabulary":
        """Load a `tokenizers` JSON file. Special tokens keep their ids for decoding but are encoded as plain text."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain = (
            not config["normalizer"]
            and not pre_tokenizer.get("add_prefix_space")
            and pre_tokenizer.get("use_regex", True)
        )
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or not is_plain
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        unicode_to_byte = _unicode_to_byte_map()

        def to_bytes(token: str) -> bytes:
            return token.translate(unicode_to_byte).encode("latin-1")

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        ids = {to_bytes(token): token_id for token, token_id in model["vocab"].items()}
        return cls.from_merges(
            ids, [(to_bytes(left), to_bytes(right)) for left, right in pairs]
        )


def _last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[bytes, bytes]:
    parts = [token[index : index + 1] for index in range(len(token))]
    token_rank = ranks[token]
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(parts[i] + parts[i + 1], token_rank), i)
            for i in range(len(parts) - 1)
        )
        if rank >= token_rank:
            raise ValueError(f"no two tokens of lower rank make {token!r}")
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts[0], parts[1]


def _unicode_to_byte_map() -> dict[int, int]:
    """Map code points from 256 upwards to the space and non-printable bytes they represent in JSON vocabularies."""
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, 256))
