"""Byte-pair encoding as a finite-state transducer, and an incremental UTF-8 decoder.

A token sequence is the encoding of its bytes if and only if the same holds for every adjacent pair
(Berglund, Martens and van der Merwe, CIAA 2024). The merges therefore compile into a
nondeterministic transducer that guesses token boundaries and validates adjacent pairs. Its
deterministic form tracks all candidate tokenizations at once and emits their common prefix.
"""

from __future__ import annotations

from collections.abc import Mapping

MAX_TRANSITIONS = 400_000

Tokens = tuple[int, ...]


class Transducer:
    """Deterministic BPE transducer whose states are built lazily as the input reaches them.

    A state is the bytes read but not yet emitted; its size is bounded by the vocabulary, not the
    input. Once `max_transitions` is reached, the caches are cleared and rebuilt on demand.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._spellings = {token: piece for piece, token in ranks.items()}
        self._prefixes = {
            piece[:end] for piece in ranks for end in range(1, len(piece) + 1)
        }
        self._max_transitions = max_transitions
        self._forget()

    def _forget(self) -> None:
        self._moves: list[dict[bytes, tuple[bytes, Tokens]]] = [{} for _ in range(256)]
        self._transitions = 0
        self._final_outputs: dict[bytes, Tokens] = {b"": ()}
        self._allowed: dict[Tokens, bool] = {}

    def feed(self, state: bytes, data: bytes) -> tuple[bytes, list[int]]:
        """Consume `data` from `state` (initially empty); return the new state and output tokens."""
        tokens: list[int] = []
        for byte in data:
            state, emitted = self._moves[byte].get(state) or self._build_move(
                state, byte
            )
            tokens += emitted
        return state, tokens

    def finish(self, state: bytes) -> Tokens:
        """Return the remaining tokens to emit if the input ends in this state."""
        outputs = self._final_outputs
        cached_length = len(state)
        while state[:cached_length] not in outputs:
            cached_length -= 1
        for end in range(cached_length + 1, len(state) + 1):
            for start in range(end):
                prefix = outputs.get(state[:start])
                last_token = self._ranks.get(state[start:end])
                if last_token is not None and self._survives_merging(
                    (*prefix[-1:], last_token)
                ):
                    outputs[state[:end]] = (*prefix, last_token)
                    break
        return outputs[state]

    def encode(self, data: bytes) -> Tokens:
        """Tokenize a complete byte string."""
        state, tokens = self.feed(b"", data)
        return (*tokens, *self.finish(state))

    def _build_move(self, state: bytes, byte: int) -> tuple[bytes, Tokens]:
        if self._transitions >= self._max_transitions:
            self._forget()
        data = state + bytes([byte])
        # One candidate for each possible start offset of the token containing the new byte.
        candidates = [
            self.finish(data[:i])
            for i in range(len(data))
            if data[i:] in self._prefixes
        ]
        common_prefix, consumed = [], 0
        for token, other_token in zip(min(candidates), max(candidates)):
            if token != other_token:
                break
            common_prefix.append(token)
            consumed += len(self._spellings[token])
        transition = self._moves[byte][state] = (data[consumed:], tuple(common_prefix))
        self._transitions += 1
        return transition

    def _survives_merging(self, tokens: Tokens) -> bool:
        """Check whether merging, lowest rank first, rebuilds one or two tokens from their bytes."""
        if tokens not in self._allowed:
            expected = [self._spellings[token] for token in tokens]
            parts = [bytes([byte]) for byte in b"".join(expected)]
            while merges := [
                (self._ranks[left + right], i)
                for i, (left, right) in enumerate(zip(parts, parts[1:]))
                if left + right in self._ranks
            ]:
                _, i = min(merges)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._allowed[tokens] = parts == expected
        return self._allowed[tokens]


def _continuation_byte_count(byte: int) -> int:
    """Return the number of continuation bytes expected after a UTF-8 lead byte."""
    return (byte >= 0xC2) + (byte >= 0xE0) + (byte >= 0xF0) if byte <= 0xF4 else 0


class IncrementalUtf8Decoder:
    """Decode UTF-8 from arbitrary byte chunks, buffering incomplete characters.

    The state is the number of continuation bytes still expected. Invalid bytes become U+FFFD.
    """

    def __init__(self) -> None:
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """Consume a chunk of bytes and return the characters it completes."""
        data = self._unfinished + data
        bytes_needed, char_start = 0, len(data)
        # UTF-8 is self-synchronizing, so the last three bytes alone determine the state.
        for i in range(max(0, len(data) - 3), len(data)):
            if bytes_needed and 0x80 <= data[i] <= 0xBF:
                bytes_needed -= 1
            else:
                bytes_needed = _continuation_byte_count(data[i])
                char_start = i
        boundary = char_start if bytes_needed else len(data)
        self._unfinished = data[boundary:]
        return data[:boundary].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at the end of the input; an incomplete character becomes U+FFFD."""
        remaining, self._unfinished = self._unfinished, b""
        return remaining.decode(errors="replace")
