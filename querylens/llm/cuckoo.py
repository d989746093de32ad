"""A cuckoo-filter index of digests.

The filter keeps a 16-bit mark of each live digest in one of two possible slots
groups, so it can take digests out again as well as in.  A mark that is found
only says "probably known": the full digests lie in buckets beside the filter,
and every hit is verified there.  When a mark finds no room, the index builds a
larger filter from the digests it stores.
"""

from __future__ import annotations

from array import array

SLOTS = 4
#: Marks that may be moved to make room for another before the filter counts as full.
MOVES = 200


class CuckooFilter:
    """Marks of digests (16 bytes or more) in ``2**bits`` groups of four slots; 0 is a free slot."""

    def __init__(self, bits: int):
        self.mask = (1 << bits) - 1
        self.slots = array("H", bytes(2 * SLOTS << bits))

    def place(self, digest: bytes) -> tuple[int, int]:
        """The mark of a digest and its first group; the other group follows from both."""
        return int.from_bytes(digest[:2], "little") or 1, int.from_bytes(digest[2:10], "little") & self.mask

    def other(self, group: int, mark: int) -> int:
        return (group ^ (mark * 0x5BD1E995)) & self.mask

    def _swap(self, group: int, old: int, new: int) -> bool:
        at = group * SLOTS
        for i in range(at, at + SLOTS):
            if self.slots[i] == old:
                self.slots[i] = new
                return True
        return False

    def __contains__(self, digest: bytes) -> bool:
        mark, group = self.place(digest)
        a, b = group * SLOTS, self.other(group, mark) * SLOTS
        return mark in self.slots[a : a + SLOTS] or mark in self.slots[b : b + SLOTS]

    def add(self, digest: bytes) -> bool:
        """False if there was no room; some other digest's mark is then lost and the filter must be rebuilt."""
        mark, group = self.place(digest)
        if self._swap(group, 0, mark):
            return True
        group = self.other(group, mark)
        for move in range(MOVES):
            if self._swap(group, 0, mark):
                return True
            at = group * SLOTS + move % SLOTS
            mark, self.slots[at] = self.slots[at], mark
            group = self.other(group, mark)
        return False

    def remove(self, digest: bytes) -> None:
        """Take out one mark of a digest that was added."""
        mark, group = self.place(digest)
        if not self._swap(group, mark, 0):
            self._swap(self.other(group, mark), mark, 0)


class DigestIndex:
    """Live digests, each with the smallest id and the number of its documents."""

    def __init__(self, expected: int = 0):
        self.bits = max(4, (expected // 3).bit_length())
        self.filter = CuckooFilter(self.bits)
        self.buckets: dict[int, list[list]] = {}
        self.resized = 0

    def _bucket(self, digest: bytes) -> int:
        return int.from_bytes(digest[10:14], "little")

    def find(self, digest: bytes) -> list | None:
        """``[digest, smallest id, documents]`` of a live digest."""
        if digest not in self.filter:
            return None
        return next((e for e in self.buckets.get(self._bucket(digest), ()) if e[0] == digest), None)

    def insert(self, digest: bytes, doc_id, n: int = 1) -> None:
        """Count ``n`` more documents, of which ``doc_id`` is the smallest id (None: none has one)."""
        entry = self.find(digest)
        if entry:
            entry[2] += n
            if doc_id is not None and (entry[1] is None or doc_id < entry[1]):
                entry[1] = doc_id
            return
        self.buckets.setdefault(self._bucket(digest), []).append([digest, doc_id, n])
        if not self.filter.add(digest):
            self._grow()

    def delete(self, digest: bytes) -> bool:
        """Forget a digest; False if it wasn't live."""
        entry = self.find(digest)
        if not entry:
            return False
        bucket = self.buckets[self._bucket(digest)]
        bucket.remove(entry)
        if not bucket:
            del self.buckets[self._bucket(digest)]
        self.filter.remove(digest)
        return True

    def _grow(self) -> None:
        """Build larger filters from the stored digests until one has room for all."""
        while True:
            self.bits += 1
            self.resized += 1
            self.filter = CuckooFilter(self.bits)
            if all(self.filter.add(e[0]) for e in self.entries()):
                return

    def entries(self):
        for bucket in self.buckets.values():
            yield from bucket
