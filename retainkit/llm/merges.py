"""Which tokens of a byte-pair vocabulary may stand side by side.

Byte-pair encoding merges neighbouring symbols in a fixed order of priority.  Its result for a
text is the only split into tokens in which no two neighbours would have merged differently,
so an encoding can be built from left to right by testing pairs of tokens.
"""

from __future__ import annotations

NEVER = 1 << 60


class Merges:
    """``priority``: every token of two or more symbols with its merge priority, lowest first."""

    def __init__(self, priority: dict[str, int], pair_limit: int = 1_000_000):
        self.priority = priority
        self.pair_limit = pair_limit
        self.known_pairs: dict[tuple[str, str], bool] = {}
        self.halves: dict[str, tuple[str, str]] = {}
        for token in sorted(priority, key=len):
            if halves := self._last_merge(token):
                self.halves[token] = halves

    def _last_merge(self, token: str) -> tuple[str, str] | None:
        """The two tokens that merge into this one last; None if merging never yields it."""
        if len(token) == 2:
            return token[0], token[1]
        for cut in range(1, len(token)):
            left, right = token[:cut], token[cut:]
            whole = all(len(x) == 1 or x in self.halves for x in (left, right))
            if whole and self._apart(left, right, before=self.priority[token]):
                return left, right
        return None

    def fits(self, left: str, right: str) -> bool:
        """True if ``right`` can follow ``left`` in the encoding of a text."""
        pair = (left, right)
        known = self.known_pairs.get(pair)
        if known is None:
            if len(self.known_pairs) >= self.pair_limit:
                self.known_pairs.clear()
            known = self.known_pairs[pair] = self._apart(left, right)
        return known

    def _apart(self, left: str, right: str, before: int = NEVER) -> bool:
        """No merge across the boundary of the two tokens happens before priority ``before``.

        Goes back in time: the younger of the two symbols at the boundary is undone until both
        are single symbols.  Two symbols that once stood there together must not merge before
        the first of them is used up by a merge away from the boundary; of equal merges the
        leftmost comes first.
        """
        priority = self.priority
        left_used = right_used = before
        while True:
            merge = priority.get(left + right, NEVER)
            if merge < left_used and (merge < right_used or merge == right_used < before):
                return False
            left_age, right_age = priority.get(left, -1) if len(left) > 1 else -1, priority.get(right, -1) if len(right) > 1 else -1
            if left_age < 0 and right_age < 0:
                return True
            if left_age > right_age:
                left_used, left = left_age, self.halves[left][1]
            else:
                right_used, right = right_age, self.halves[right][0]
