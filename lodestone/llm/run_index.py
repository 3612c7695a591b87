"""A run-compressed Burrows-Wheeler index of short texts, for finding long repeats.

Repetitive texts have a transform with few runs of equal letters. Only the runs are
kept, with a text position sampled at both ends of each. Queries are read from right
to left, all in step: while the letter before the current match agrees with the
transform the match grows; otherwise it moves to the nearest run of the wanted letter,
above or below, whose sampled text agrees longest.
"""

from __future__ import annotations

import numpy as np

_SEPARATOR = 0xFF  # no byte of UTF-8


def _settle(order: np.ndarray, rank: np.ndarray, places: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sort the suffixes at ``places`` of the order by ``keys``; returns the places still tied.

    Suffixes that tie share a rank, the first of their places.
    """
    turn = np.argsort(keys)
    suffixes, keys = order[places][turn], keys[turn]
    order[places] = suffixes
    fresh = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    rank[suffixes] = places[np.maximum.accumulate(np.where(fresh, np.arange(len(keys)), 0))]
    return places[~(fresh & np.append(fresh[1:], True)[: len(keys)])]


class RunIndex:
    """Index of distinct ``texts``, each with a number; tells the least number among texts that hold a string.

    ``length`` (16 or more) is that of the strings asked about.
    """

    def __init__(self, texts: list[bytes], numbers: np.ndarray, length: int):
        self.length = length
        data = np.frombuffer(b"".join(t + b"\xff" for t in texts) + bytes(128), dtype=np.uint8)
        n = len(data) - 128
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
        keys = np.zeros(n, dtype=np.uint64)
        for k in range(8):
            keys = (keys << np.uint64(8)) | data[k : k + n]
        order, rank, depth = np.arange(n), np.empty(n, dtype=np.int64), 8
        tied = _settle(order, rank, order.copy(), keys)
        del keys
        # texts are distinct, so suffixes differ before they have passed a whole one
        while depth < length or len(tied):
            if depth < length <= 2 * depth:
                half, half_rank = depth, rank.copy()
            ahead = order[tied] + depth
            tied = _settle(order, rank, tied, (rank[order[tied]] << 32) | np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0))
            depth *= 2
        # neighbours in the order that agree in their first ``length`` bytes form a group
        late = np.minimum(order + length - half, n - 1)
        same = (half_rank[order[1:]] == half_rank[order[:-1]]) & (half_rank[late[1:]] == half_rank[late[:-1]])
        starts = np.flatnonzero(np.append(True, ~same))
        least = np.minimum.reduceat(np.repeat(numbers, sizes)[order], starts)
        kept = np.append(True, least[1:] != least[:-1])
        self._group_starts, self._least = starts[kept], least[kept]

        letters = data[order - 1]
        letters[order == 0] = _SEPARATOR
        first = np.flatnonzero(np.append(True, letters[1:] != letters[:-1]))
        last = np.append(first[1:], n) - 1
        self._letter = letters[first].astype(np.int64)
        by_letter = np.argsort(self._letter, kind="stable")
        run_sizes = (last - first + 1)[by_letter]
        self._keys = (self._letter[by_letter] << 32) | first[by_letter]
        # rows that begin with a letter follow those of smaller letters, in the order of the runs
        self._lands = np.cumsum(run_sizes) - run_sizes
        self._sizes, self._first = run_sizes, first
        #: the eight bytes from every place on, without copies
        self._words = np.ndarray(len(data) - 7, dtype=np.uint64, buffer=data, strides=(1,))
        self._start = int(order[0])
        self._top, self._bottom = order[first[by_letter]], order[last[by_letter]]

    @property
    def runs(self) -> int:
        return len(self._first)

    def _agreement(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common bytes of the text from places ``a`` and ``b`` on, ``most`` at most."""
        out, going, last = np.zeros(len(a), dtype=np.int64), np.flatnonzero(most > 0), len(self._words) - 1
        for step in range(0, int(most.max(initial=0)), 8):
            if not len(going):
                break
            apart = self._words[np.minimum(a[going] + step, last)] ^ self._words[np.minimum(b[going] + step, last)]
            same = np.where(apart == 0, 8, (apart.view(np.uint8).reshape(-1, 8) != 0).argmax(axis=1))
            out[going] += same
            going = going[(same == 8) & (step + 8 < most[going])]
        return np.minimum(out, most)

    def stream(self, queries: np.ndarray, sizes: np.ndarray):
        """Matching statistics of right-aligned ``queries``, last letters first.

        ``queries`` has a column per letter; yields for each column, from the right, the
        rows still being read, their place in the order and the length of the longest
        match that begins there.
        """
        count, width = queries.shape
        row, place, match = np.zeros(count, dtype=np.int64), np.full(count, self._start), np.zeros(count, dtype=np.int64)
        live = np.arange(count)
        for step in range(width):
            live = live[sizes[live] > step]
            letters = queries[live, width - 1 - step]
            # in order of letter and row, searches visit the runs one after the other; rows
            # stay in order from step to step, but for those that lose their match
            turn = np.argsort(letters, kind="stable")
            live, wanted = live[turn], letters[turn].astype(np.int64)
            at = np.searchsorted(self._keys, (wanted << 32) | row[live], "right") - 1
            low = np.maximum(at, 0)
            here = (at >= 0) & (self._keys[low] >> 32 == wanted)
            inside = row[live] - (self._keys[low] & 0xFFFFFFFF)
            grows = here & (inside < self._sizes[low])
            # otherwise the nearest runs of the letter are this one, above, and the next, below
            lost = np.flatnonzero(~grows)
            if len(lost):
                above, below = low[lost], np.minimum(at[lost] + 1, len(self._keys) - 1)
                up, down = here[lost], self._keys[below] >> 32 == wanted[lost]
                now, most = place[live[lost]], match[live[lost]]
                high = np.where(up, self._agreement(now, self._bottom[above], np.where(up, most, 0)), -1)
                deep = np.where(down, self._agreement(now, self._top[below], np.where(down, most, 0)), -1)
                rises = high >= deep
                low[lost] = np.where(rises, above, below)
                inside[lost] = np.where(rises, self._sizes[above] - 1, 0)
                place[live[lost]] = np.where(rises, self._bottom[above], self._top[below])
                match[live[lost]] = np.maximum(high, deep)
            known = match[live] >= 0
            row[live] = np.where(known, self._lands[low] + inside, 0)
            place[live] = np.where(known, place[live] - 1, 0)
            match[live] += 1
            yield live, row[live], match[live]

    def least_holders(self, texts: list[bytes]) -> list[np.ndarray]:
        """For every string of ``length`` bytes in each text, the least number of an indexed text that holds it.

        Strings that no indexed text holds get the largest 64-bit number.
        """
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        width = int(sizes.max(initial=0))
        queries = np.frombuffer(b"".join(t.rjust(width, b"\0") for t in texts), dtype=np.uint8).reshape(len(texts), width)
        found = np.full((len(texts), width), np.iinfo(np.int64).max)
        for step, (live, row, match) in enumerate(self.stream(queries, sizes)):
            long = match >= self.length
            group = np.searchsorted(self._group_starts, row[long], "right") - 1
            found[live[long], width - 1 - step] = self._least[group]
        return [f[width - s : width - self.length + 1] for f, s in zip(found, sizes.tolist(), strict=True)]
