"""Banded bit-parallel edit distance.

Column by column, one integer holds how the distances differ
between neighbouring rows of the band around the diagonal (Hyyroe's variant of
Myers' method). A column then costs a few integer operations whatever the band.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence


def distance_within(a: Sequence[Hashable], b: Sequence[Hashable], limit: int) -> int:
    """Insertions, deletions and substitutions that turn ``a`` into ``b``; ``limit`` + 1 if there are more than ``limit``."""
    if len(a) > len(b):
        a, b = b, a
    low, end = 0, len(a)
    while low < end and a[low] == b[low]:
        low += 1
    while end > low and a[end - 1] == b[end - 1 + len(b) - len(a)]:
        end -= 1
    a, b = a[low:end], b[low:end + len(b) - len(a)]
    if len(b) - len(a) > limit:
        return limit + 1
    if not a:
        return len(b)
    limit = min(limit, len(b))
    rows: dict[Hashable, int] = {}
    for i, item in enumerate(a):
        rows[item] = rows.get(item, 0) | 1 << i
    full = (1 << 2 * limit + 1) - 1
    up, down = full >> limit << limit, 0  # bit t is row j - limit + t of column j
    score = min(limit, len(a))
    for j, item in enumerate(b, 1):
        held, off = rows.get(item, 0), j - limit - 1
        same = (held >> off if off >= 0 else held << -off) & full
        diagonal = ((same & up) + up ^ up | same | down) & full
        right, left = down | ~(diagonal | up) & full, diagonal & up
        bottom = len(a) - (j - limit)  # the last row's bit, once the band has reached it
        if bottom >= 2 * limit:
            score += not diagonal >> 2 * limit & 1
            if score > 3 * limit:  # at most 2 * limit steps can lower it again
                return limit + 1
        else:
            score += (right >> bottom & 1) - (left >> bottom & 1)
        up, down = left | ~(diagonal >> 1 | right) & full, diagonal >> 1 & right
    return min(score, limit + 1)
