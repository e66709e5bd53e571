"""A growing cuckoo filter: set membership in about two bytes per key, with removal."""

from __future__ import annotations

from array import array

SLOTS = 4
MOST_KICKS = 200


class CuckooFilter:
    """Holds 64-bit keys as 16-bit fingerprints in buckets of four.

    ``key in f`` is true for every key added and not removed, and rarely true
    for others. When a table is full, another of twice the size is chained.
    """

    def __init__(self, data: bytes | None = None, expected: int = 1000):
        self.tables: list[array] = []
        at = 0
        while data and at < len(data):
            n = int.from_bytes(data[at : at + 8], "little")
            self.tables.append(array("H", data[at + 8 : at + 8 + 2 * n]))
            at += 8 + 2 * n
        if not self.tables:
            self._grow(expected)

    def _grow(self, expected: int) -> None:
        buckets = 1 << max(4, (int(expected / (0.9 * SLOTS))).bit_length())
        self.tables.append(array("H", bytes(2 * SLOTS * buckets)))

    def to_bytes(self) -> bytes:
        return b"".join(len(t).to_bytes(8, "little") + t.tobytes() for t in self.tables)

    @staticmethod
    def _places(key: int, table: array) -> tuple[int, int, int, int]:
        mask = len(table) // SLOTS - 1
        mark = (key >> 48) or 1
        first = key & mask
        return mark, first, first ^ (mark * 0x5BD1E995 & mask), mask

    def __contains__(self, key: int) -> bool:
        for table in self.tables:
            mark, a, b, _ = self._places(key, table)
            if mark in table[a * SLOTS : a * SLOTS + SLOTS] or mark in table[b * SLOTS : b * SLOTS + SLOTS]:
                return True
        return False

    def add(self, key: int) -> None:
        table = self.tables[-1]
        mark, a, b, mask = self._places(key, table)
        moves = []
        for bucket in (a, b):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not table[slot]:
                    table[slot] = mark
                    return
        bucket = a
        for kick in range(MOST_KICKS):
            slot = bucket * SLOTS + kick % SLOTS
            moves.append((slot, table[slot]))
            mark, table[slot] = table[slot], mark
            bucket ^= mark * 0x5BD1E995 & mask
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not table[slot]:
                    table[slot] = mark
                    return
        for slot, old in reversed(moves):
            table[slot] = old
        self._grow(len(table))
        self.add(key)

    def remove(self, key: int) -> None:
        """Take out a key that was added before."""
        for table in reversed(self.tables):
            mark, a, b, _ = self._places(key, table)
            for bucket in (a, b):
                for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                    if table[slot] == mark:
                        table[slot] = 0
                        return
