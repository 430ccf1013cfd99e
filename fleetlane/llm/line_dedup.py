"""Removes lines that occur elsewhere in the corpus, exactly or nearly.

Equal lines are merged first.  Edits anywhere in a line leave some runs of its
letters whole, so lines that share a run from a sample of each are looked at
together.  Pairs that differ on both sides of the run, or too much in length or
in where the run stands, are passed over; the others are compared as they are
written.  Of every group of linked lines, the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlane.llm import words
from fleetlane.llm.graph import components, stars
from fleetlane.sources.tables import materialize

SIMILARITY = 0.8
# Shorter lines are removed only if they are equal: one edit makes "Page 1" another page.
LEAST_WORDS = 5
# Runs of letters sampled from a line, and the letters of each.
RUNS, LENGTH = 12, 12
# Lines of one run that a task compares with as many others at most.
TILE = 8192
# Pairs of lines that a task keeps before it sums them up as groups.
PAIRS = 1 << 20
# Pairs of lines whose edit distances are found at once, and about how many letters they have.
TOGETHER, LETTERS = 1024, 1 << 20
# Bits that tell which pieces a line has.
PIECES = 1 << 13
_INSIDE = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
_BREAK = np.arange(256) != 10
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def edit_distance(a: str, b: str, most: int | None = None) -> int:
    """Insertions, deletions and replacements between two strings, a column of the table at a time.

    If there are more than ``most``, it may stop early and return any larger number.

    The bits of two integers say where neighbouring cells of the column rise or
    fall by one (Myers' algorithm).
    """
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    end = next((i for i, (x, y) in enumerate(zip(a[::-1], b[::-1], strict=False)) if x != y), min(len(a), len(b)))
    a, b = a[: len(a) - end], b[: len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    full, top, distance = (1 << len(a)) - 1, 1 << len(a) - 1, len(a)
    rise, fall = full, 0
    # each column left can lower the distance by one
    bound = (len(a) + len(b) if most is None else most) + len(b)
    for done, c in enumerate(b):
        if distance + done > bound:
            return distance + done - len(b)
        if most is not None and done % 64 == 63:
            # every way to the end passes this column, and needs what the rest differs in length
            cells = np.cumsum(_bits(rise, len(a)) - _bits(fall, len(a))) + done
            left = np.abs(np.arange(len(a) - 1, -1, -1) - (len(b) - done))
            least = min(int((cells + left).min()), done + abs(len(a) - len(b) + done))
            if least > most:
                return least
        match = where.get(c, 0)
        diagonal = (((match & rise) + rise) ^ rise) | match | fall
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
        distance += bool(up & top) - bool(down & top)
        up = up << 1 | 1
        rise = (down << 1 | ~(diagonal | up)) & full
        fall = up & diagonal & full
    return distance


def _bits(x: int, size: int) -> np.ndarray:
    """The lowest ``size`` bits of an integer, lowest first."""
    raw = np.frombuffer(x.to_bytes(-(-size // 8), "little"), np.uint8)
    return np.unpackbits(raw, count=size, bitorder="little").astype(np.int32)


def some_edits(a: str, b: str) -> int:
    """A number of edits that make ``b`` of ``a``: quick to find, and seldom far from the least.

    Where the strings part, both go on from the next few letters that they share.
    """
    i = j = edits = 0
    while i < len(a) and j < len(b):
        step = 64
        while step:
            if a[i : i + step] == b[j : j + step] and i + step <= len(a):
                i, j = i + step, j + step
            else:
                step //= 2
        for skipped in (0, 1, 2, 4, 8, 16, 32):
            found = b.find(a[i + skipped : i + skipped + 8], j, j + 2 * skipped + 48) if i + skipped + 8 <= len(a) else -1
            if found >= 0:
                edits += max(skipped, found - j)
                i, j = i + skipped, found
                break
        else:
            break
    return edits + max(len(a) - i, len(b) - j)


def similar(a: str, b: str, least: float) -> bool:
    """Whether at most ``1 - least`` of the longer string has to be edited."""
    size = max(len(a), len(b))
    return abs(len(a) - len(b)) <= (1 - least) * size and edit_distance(a, b, int((1 - least) * size)) <= (1 - least) * size


def are_similar(a: list[str], b: list[str], least: float) -> np.ndarray:
    """:func:`similar` for many pairs of strings, of which those of like length are compared at once."""
    size = np.array([[len(x), len(y)] for x, y in zip(a, b, strict=True)]).reshape(-1, 2)
    most = ((1 - least) * size.max(axis=1)).astype(int)
    found = np.zeros(len(a), bool)
    order = np.argsort(size.sum(axis=1), kind="stable")
    order = order[np.abs(size[order, 0] - size[order, 1]) <= most[order]]
    total = size.sum(axis=1)[order]
    first = 0
    while first < len(order):
        last = min(int(np.searchsorted(total, 1.15 * total[first] + 8, "right")), first + TOGETHER,
                   first + 10 + LETTERS // int(total[first] + 1))
        some = order[first:last]
        if len(some) < 8 or most[some].max() >= _far(np.uint16):
            found[some] = [similar(a[i], b[i], least) for i in some.tolist()]
        else:
            found[some] = _within([a[i] for i in some.tolist()], [b[i] for i in some.tolist()], size[some], most[some])
        first = last
    return found


def _far(kind: type) -> int:
    """Stands for any distance as large or larger, in a table of such numbers; leaves room to add up to 32."""
    return int(np.iinfo(kind).max) - 35


def _within(a: list[str], b: list[str], size: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Whether at most ``most`` edits make each string of ``b`` of the one in ``a``.

    The table of distances is filled for all pairs together, one line of cells
    with the same ``i + j`` after the other, and only as far from the diagonal
    as so few edits can lead.  Pairs must be sorted by their letters in all.
    """
    codes = [np.frombuffer("".join(x).encode("utf-32-le", "surrogatepass"), np.uint32) for x in (a, b)]
    known = np.zeros(max(int(c.max(initial=0)) for c in codes) + 1, bool)
    for c in codes:
        known[c] = True
    number = np.cumsum(known)
    number = number.astype(np.uint8 if number[-1] < 256 else np.uint32)
    apart = size[:, 1] - size[:, 0]
    spare = (most - np.abs(apart)) // 2
    low = int((np.minimum(apart, 0) - spare).min()) // 2 * 2
    cells = (int((np.maximum(apart, 0) + spare).max()) - low) // 2 + 1
    longest, edge = int(size.max()), cells + abs(low) + 2

    def table(codes: np.ndarray, size: np.ndarray) -> np.ndarray:
        out = np.zeros((len(size), longest + 2 * edge), number.dtype)
        out[:, edge : edge + longest][np.arange(longest) < size[:, None]] = number[codes]
        return np.ascontiguousarray(out.T)

    left, right = table(codes[0], size[:, 0])[::-1].copy(), table(codes[1], size[:, 1])
    found, lane, total = np.zeros(len(a), bool), np.arange(len(a)), size.sum(axis=1)
    # distances of the last line of cells and of the one before, with an edge on both sides
    kind = np.uint8 if most.max() < _far(np.uint8) else np.uint16
    far = _far(kind)
    now, before = (np.full((cells + 2, len(a)), far, kind) for _ in range(2))
    now[1 - low // 2] = 0
    away = np.abs(low + 2 * np.arange(cells)[:, None] - apart).astype(np.uint16)
    differ = np.empty((cells, len(a)), bool)
    done = int(np.searchsorted(total, 0, "right"))
    found[:done] = True
    for line in range(1, int(total[-1]) + 1):
        odd = line % 2
        i, j = (line - low - odd) // 2, (line + low + odd) // 2
        start = longest + edge - i
        np.not_equal(left[start : start + cells], right[edge + j - 1 : edge + j - 1 + cells], out=differ)
        inner = before[1:-1]
        inner += differ.view(np.uint8)
        step = np.minimum(now[odd : odd + cells], now[odd + 1 : odd + 1 + cells])
        step += 1
        np.minimum(inner, step, out=inner)
        now, before = before, now
        if done < len(lane) and total[lane[done]] == line:
            end = int(np.searchsorted(total[lane], line, "right"))
            own = lane[done:end]
            found[own] = now[1 + (apart[own] - low) // 2, np.arange(done, end)] <= most[own]
            done = end
        if line % 32 == 0:
            np.minimum(now, far, out=now)
            np.minimum(before, far, out=before)
            # every way to the end passes a cell of this line or next to it, and has to reach the last diagonal
            stay = (now[1:-1] + away).min(axis=0) <= most[lane] + 2
            stay[:done] = False
            if not stay.any():
                break
            if stay.mean() < 0.8:
                lane, done = lane[stay], 0
                now, before, left, right, away = (np.compress(stay, x, axis=1) for x in (now, before, left, right, away))
                differ = np.empty((cells, len(lane)), bool)
    return found


def _pieces(texts: list[str]) -> np.ndarray:
    """The set of each text's six-byte pieces, as a row of bits."""
    out = np.zeros((len(texts), PIECES // 64), np.uint64)
    for first in range(0, len(texts), 256):
        raw = [t.encode("utf-8", "replace") for t in texts[first : first + 256]]
        size = np.array([len(r) for r in raw])
        data = np.frombuffer(b"".join(raw) + bytes(8), np.uint8)
        eight = np.ndarray(len(data) - 8, "<u8", data, strides=(1,))
        place = ((eight << np.uint64(16)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PIECES.bit_length() + 1)).astype(np.int64)
        end = np.cumsum(size)
        whole = np.arange(len(eight)) + 6 <= np.repeat(end, size)
        bits = np.zeros((len(raw), PIECES), bool)
        bits.ravel()[(np.repeat(np.arange(len(raw)) * PIECES, size) + place)[whole]] = True
        out[first : first + 256] = np.packbits(bits, axis=1).view(np.uint64)
    return out


def _least_common(a: np.ndarray, b: np.ndarray, share: float) -> np.ndarray:
    """Bits that two sets of ``a`` and ``b`` bits have in common at least, if they share so much of the smaller.

    Other pieces of long lines often fall on the same bits by chance.
    """
    shared = share * np.minimum(a, b)
    chance = (a - shared) * (b - shared) / PIECES
    return shared + np.maximum(chance - 4 * np.sqrt(chance), 0)


def sampled_runs(letters: np.ndarray, size: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of about ``RUNS`` runs of each line, the line of each, and the letters around it.

    ``letters`` are the lines' letters without anything between them, ``size``
    how many each line has.  The smallest hashes are taken, so that similar
    lines choose the same runs.  The last result holds a hash of the four
    letters before a run in its upper 12 bits, one of those after it in the next
    12, and how far into the line the run starts, in 256ths, in the lowest 8.
    """
    if len(letters) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
    eight = np.ndarray(len(letters) - 7, "<u8", np.ascontiguousarray(letters), strides=(1,))
    n = len(letters) - length + 1
    h = eight[:n] * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    h += eight[length - 8 :]
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    runs = np.maximum(size - length + 1, 0)
    most = (np.minimum(RUNS / np.maximum(runs, 1), 1) * (2**32 - 1)).astype(np.uint32)
    most = np.repeat(most, size)[:n]
    at = np.flatnonzero((h >> np.uint64(32)).astype(np.uint32) <= most)
    first = np.cumsum(size) - size
    line = np.searchsorted(first + size, at, "right")
    inside = at - first[line] < runs[line]
    at, line = at[inside], line[inside]
    four = np.ndarray(len(letters) - 3, "<u4", np.ascontiguousarray(letters), strides=(1,))

    def hashed(start: np.ndarray, known: np.ndarray) -> np.ndarray:
        grams = np.where(known, four[np.clip(start, 0, len(four) - 1)], 0).astype(np.uint32)
        return grams * np.uint32(0x9E3779B1) >> np.uint32(20)

    before = hashed(at - 4, at - 4 >= first[line])
    after = hashed(at + length, at + length + 4 <= first[line] + size[line])
    place = ((at - first[line]) * 256 // size[line]).astype(np.uint32)
    return words.mix(h[at]), line, before << np.uint32(20) | after << np.uint32(8) | place


def _lines(texts: pa.Array) -> Iterator[tuple]:
    """Lines that aren't blank, in chunks of texts.

    First text of the chunk; text, number, hash and bytes of each line; the
    number of its letters, or none if it has few words; and all those letters.
    """
    data, offsets = words.text_bytes(texts)
    for a, b in words.chunks(offsets):
        part = data[offsets[a] : offsets[b]]
        off = offsets[a : b + 1] - offsets[a]
        rows = words.split(part, off, _BREAK)
        if not len(rows.start):
            continue

        def count(what: np.ndarray, start: np.ndarray = rows.start) -> np.ndarray:
            return np.add.reduceat(what, start, dtype=np.int32)

        some = count(~_SPACE[part]) > 0
        inside = _INSIDE[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        size = np.where(count(begins) >= LEAST_WORDS, count(inside), 0)
        raw = part.tobytes()
        start, length, text = rows.start[some], rows.length[some], rows.text[some]
        line = np.fromiter((xxhash.xxh64_intdigest(raw[i:j]) for i, j in zip(start.tolist(), (start + length).tolist(), strict=True)),
                           np.uint64, len(start))
        breaks = np.append(0, np.cumsum(part == 10))
        number = breaks[start] - breaks[off[text]]
        inside[rows.start[0] :] &= np.repeat(size > 0, np.diff(rows.start, append=len(part)))
        yield a, text, number, line.view(np.int64), length, size[some], words.lower_latin(part)[inside]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and hash of every line that isn't blank."""
    for batch in batches:
        for a, doc, number, line, *_ in _lines(batch.column(2)):
            doc = pa.array(doc + a)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(doc), batch.column(1).take(doc), pa.array(number), pa.array(line)],
                ["doc_id", "copy", "number", "line"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sampled runs of every line with enough words."""
    seen = np.zeros(0, np.int64)
    for batch in batches:
        for *_, line, length, size, letters in _lines(batch.column(0)):
            key, at, around = sampled_runs(letters, size)
            # a line that comes again and again is described once
            new, first = np.unique(line, return_index=True)
            fresh = np.zeros(len(line), bool)
            fresh[first[~np.isin(new, seen)]] = True
            seen = np.union1d(seen, new)
            own = fresh[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[own].view(np.int64)), pa.array(line[at[own]]), pa.array(length[at[own]].astype(np.int32)),
                 pa.array(around[own].view(np.int32))], ["key", "line", "length", "around"])


def _by_key(work):
    """Call ``work`` with the columns of whole keys, from rows that are sorted by key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            key = held.column(0).to_numpy()
            whole = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if whole:  # the last key may go on in the next batch
                yield work(*held.slice(0, whole).columns)
                held = held.slice(whole)
        if held is not None and len(held):
            yield work(*held.columns)

    return run


def _meetings(similarity: float):
    """Lines that may be similar to another one with the same run, by a hash of all that meet there.

    Their lengths and what stands on either side of the run must allow for the
    similarity, and the letters before or after the run must be the same, as they
    are in most runs that edits leave whole.  Similar lines share many runs, and
    most often the same lines do.
    """
    most = TILE
    # places are rounded, and blanks and signs may stand more on one side
    moved = 1 - similarity + 0.05

    def work(key, line, length, around) -> pa.RecordBatch:
        key, length, line, around = (c.to_numpy() for c in (key, length, line, around))
        same = key[1:] == key[:-1]
        shared = np.flatnonzero(np.append(same, False) | np.append(False, same)[: len(key)])  # most runs are in one line only
        shared = shared[np.lexsort((line[shared], length[shared], key[shared]))]
        key, length, line, around = (c[shared] for c in (key, length, line, around))
        once = np.append(True, (key[1:] != key[:-1]) | (line[1:] != line[:-1]))[: len(key)]
        key, length, line, around = (c[once] for c in (key, length, line, around))
        group, at, step = np.arange(len(key)), np.arange(len(key)), 0
        pairs, n_pairs = [(at[:0], at[:0])], 0

        def joined() -> tuple[np.ndarray, np.ndarray]:
            return stars(*(np.concatenate(x) for x in zip(*pairs, strict=True)))

        while len(at):
            step += 1
            at = at[at + step < len(key)]
            at = at[(key[at] == key[at + step]) & (length[at + step] - length[at] <= (1 - similarity) * length[at + step])]
            differ = around[at] ^ around[at + step]
            same = (differ >> 8 & 0xFFF == 0) | (differ >> 20 & 0xFFF == 0)
            near = at[same]
            short, long = length[near], length[near + step]
            left, right = ((around[i] & 0xFF) * (n / 256) for i, n in ((near, short), (near + step, long)))
            near = near[np.abs(left - right) + np.abs(short - left - (long - right)) <= moved * long]
            pairs.append((near, near + step))
            n_pairs += len(near)
            if n_pairs > PAIRS:
                pairs, n_pairs = [joined()], 0
        # lines meet only if such pairs lead from one to the other
        node, smallest = joined()
        group[node] = smallest
        met = np.union1d(node, smallest)
        met = met[np.argsort(group[met], kind="stable")]
        key, line = group[met], line[met]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        size = np.diff(first, append=len(key))
        order = np.lexsort((line, key))
        group = np.add.reduceat(words.mix(line[order].view(np.uint64)), first) if len(first) else np.zeros(0, np.uint64)
        small = np.repeat(size <= most, size)
        out = [(np.repeat(group, size)[small], line[small])]
        for k in np.flatnonzero(size > most):  # a crowded run is split into blocks, which meet in pairs
            blocks = np.array_split(line[first[k] : first[k] + size[k]], -(-size[k] // most))
            for i, a in enumerate(blocks):
                for j, b in enumerate(blocks[:i]):
                    tile = words.mix(np.full(len(a) + len(b), group[k] + np.uint64(i << 32 | j), np.uint64))
                    out.append((tile, np.append(a, b)))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([g for g, _ in out]).view(np.int64)), pa.array(np.concatenate([x for _, x in out]))],
            ["meeting", "line"])

    return _by_key(work)


def _compared_here(meeting: np.ndarray, a: np.ndarray, b: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """Whether two lines are to be compared in this meeting, of all where both are.

    ``a`` and ``b`` hold the meetings of each pair's lines, one pair a row, and
    zeros after them.  The first of their common meetings counts, in an order
    that depends on the pair.
    """
    turn = (pair.view(np.uint64) & np.uint64(63)) * np.uint64(0x9E3779B97F4A7C15)
    prime = np.uint64(0xFF51AFD7ED558CCD)
    rank = (a.view(np.uint64) ^ turn[:, None]) * prime
    earlier = np.where((a != 0) & (rank < ((meeting.view(np.uint64) ^ turn) * prime)[:, None]), a, 0)
    here = np.ones(len(a), bool)
    for column in earlier.T:
        here &= (column == 0) | ~(b == column[:, None]).any(axis=1)
    return here


def _verified(similarity: float):
    """Links between lines of one meeting whose texts are similar, as many as connect them.

    Lines with a passage in common share many runs.  Each pair is compared in
    one of the meetings of both, which a hash picks, so that the meetings of a
    frequent passage share the work.
    """
    # single letters edited all over leave about this share of the pieces whole, other edits far more
    whole = 0.9 * similarity**6

    def work(key, line, text, meetings) -> pa.RecordBatch:
        key, line = key.to_numpy(), line.to_numpy()
        # a document that is there twice brings its lines twice
        once = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (line[1:] != line[:-1]))[: len(key)])
        key, line, text, meetings = key[once], line[once], text.take(once).to_pylist(), meetings.take(once)
        size = np.array([len(t) for t in text])
        meetings = meetings.combine_chunks()
        count = np.diff(meetings.offsets.to_numpy())
        own = np.zeros((len(key), count.max(initial=1)), np.int64)
        own[np.arange(own.shape[1]) < count[:, None]] = meetings.flatten().to_numpy()
        pieces = _pieces(text)
        n_pieces = np.bitwise_count(pieces).sum(axis=1, dtype=np.int32)
        root = np.arange(len(key))
        links: list[tuple[int, int]] = []

        def link(i: int, j: int) -> None:
            if root[i] != root[j]:
                first, last = np.searchsorted(key, key[i]), np.searchsorted(key, key[i], "right")
                part = root[first:last]
                part[part == root[j]] = root[i]
                links.append((i, j))

        def promising(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            """Pairs that are compared here and have enough pieces in common."""
            here = _compared_here(key[i], own[i], own[j], line[i] ^ line[j])
            i, j = i[here], j[here]
            both = np.bitwise_count(pieces[i] & pieces[j]).sum(axis=1, dtype=np.int32)
            enough = both >= _least_common(n_pieces[i], n_pieces[j], whole)
            return np.stack([i[enough], j[enough]], axis=1)

        def settle(pairs: list[tuple[int, int]]) -> None:
            pairs = [(i, j) for i, j in pairs if root[i] != root[j]]
            same = are_similar([text[i] for i, _ in pairs], [text[j] for _, j in pairs], similarity)
            for k in np.flatnonzero(same).tolist():
                link(*pairs[k])

        at, step = np.arange(len(key)), 0
        unsure: list[tuple[int, int]] = []
        while len(at):
            step += 1
            at = at[at + step < len(key)]
            # sizes ascend within a key, so lines further on are too long as well
            at = at[(key[at] == key[at + step]) & (size[at + step] - size[at] <= (1 - similarity) * size[at + step])]
            # lines that are connected already need no further link
            apart = at[root[at] != root[at + step]]
            for k in range(0, len(apart), 2048):
                for i, j in promising(apart[k : k + 2048], apart[k : k + 2048] + step).tolist():
                    if root[i] != root[j]:
                        if some_edits(text[i], text[j]) <= (1 - similarity) * size[j]:
                            link(i, j)
                        else:
                            unsure.append((i, j))
            if len(unsure) >= 4 * TOGETHER:
                settle(unsure)
                unsure = []
        settle(unsure)
        u, v = (line[np.array(x, np.int64)] for x in (zip(*links, strict=True) if links else ((), ())))
        a, b = stars(u, v) if links else (line[:0], line[:0])
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return _by_key(work)


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Lines to remove: ``doc_id, copy`` (a hash of the text) and ``numbers`` of its lines, from zero."""
    spark = docs.sparkSession
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("copy"), F.col("text").cast("string"))
    lines = materialize(spark, keyed.mapInArrow(
        _describe, "doc_id long, copy long, number long, line long"), "lines")
    place = F.struct("doc_id", "copy", "number")
    merged = materialize(spark, lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("times")), "merged_lines")

    runs = keyed.select("text").mapInArrow(_runs, "key long, line long, length int, around int")
    near = runs.repartition("key").sortWithinPartitions("key").mapInArrow(_meetings(similarity), "meeting long, line long")
    near = materialize(spark, near.groupBy("line").agg(F.collect_set("meeting").alias("meetings")), "similar_lines")
    wanted = merged.join(near, "line").groupBy("first.doc_id", "first.copy").agg(
        F.collect_list(F.struct(F.col("first.number"), "line", "meetings")).alias("wanted"))
    # the texts are the large side, and needn't be sorted
    texts = keyed.join(wanted.hint("shuffle_hash"), keyed.doc_id.eqNullSafe(wanted.doc_id) & (keyed.copy == wanted.copy)).select(
        F.explode("wanted").alias("w"), F.split("text", "\n").alias("parts")).select(
        "w.line", F.lower(F.get("parts", F.col("w.number").cast("int"))).alias("text"), "w.meetings")
    links = texts.select(F.explode("meetings").alias("meeting"), "line", "text", "meetings")
    links = links.repartition("meeting").sortWithinPartitions("meeting", F.length("text"), "line").mapInArrow(
        _verified(similarity), "a long, b long")

    linked = materialize(spark, components(links), "linked_lines")
    linked = linked.unionAll(linked.select(F.col("component").alias("node"), "component").distinct())
    groups = merged.join(linked, merged.line == F.col("node")).select("line", "component", "first")
    first = groups.groupBy("component").agg(F.min("first").alias("group_first"))
    groups = materialize(spark, groups.select("line", "component").join(first, "component").drop("component"), "first_lines")
    # a line that is there once and like no other stays
    stays = merged.join(groups, "line", "left").where((F.col("times") > 1) | F.col("group_first").isNotNull()).select(
        "line", F.coalesce("group_first", "first").alias("first"))
    return lines.join(stays, "line").where(place != F.col("first")).groupBy("doc_id", "copy").agg(
        F.collect_set(F.col("number").cast("int")).alias("numbers"))


def deduplicate(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every row of ``docs``, its ``text`` without the lines that occur before.

    "Before" means at a smaller doc_id, or further up in the same text; a null
    doc_id comes first.  Lines are equal if all their characters are.  Lines of
    ``LEAST_WORDS`` words or more (runs of letters) also go if enough of an
    earlier one stays when it is edited into them, whatever the case of its
    letters.  Blank lines stay unless they are all that is left, and a text
    whose lines all go becomes empty.  Rows equal in ``doc_id`` and ``text`` are
    one document and keep the same lines.  Null texts stay null.  Other columns
    are passed on, whatever they are called.

    Similar lines are missed if no sampled run of letters is the same in both:
    hardly ever when words differ, more often when single letters do all over a
    line.
    """
    # stored, so that its size is known and a small one needn't move the texts
    gone = materialize(docs.sparkSession, repeated_lines(docs, similarity), "repeated_lines")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    rows = rows.join(gone, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("copy")), "left")
    kept = F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("numbers", i))
    text = F.when(F.exists(kept, lambda line: line.rlike(r"\S")), F.array_join(kept, "\n")).otherwise("")
    text = F.when(F.col("numbers").isNull(), F.col("row.text")).otherwise(text)
    return rows.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
