"""Finding leaked credentials with one deterministic automaton for all rules.

Every rule's regular expression becomes a set of positions (one per character
it can read).  A subset construction over all rules at once gives one
automaton, which is minimised and stored as an integer transition array.  A
text is then read once, one table lookup per character, whatever the number
of rules.  The automaton reports where matches end; the few reported matches
are followed backwards to their start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateweave.llm.tables import load
from rateweave.session import ship_with_tasks

ship_with_tasks(__name__)


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret.

    ``pattern`` may use literals, ``[...]`` classes, ``\\xNN`` escapes, groups,
    ``|``, ``?``, ``*``, ``+`` and ``{m,n}``, over ASCII.  Matches are leftmost
    and longest, and do not overlap others of the same rule.  A match whose
    ``counted_group`` has fewer than ``min_chars`` characters is passed over.
    """

    name: str
    pattern: str
    min_chars: int = 1
    counted_group: int = 0
    ignore_case: bool = False


BASE_RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               min_chars=8, counted_group=2, ignore_case=True),
    SecretRule("access", "AKIA[A-Z0-9]+", min_chars=16),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
# Published forms of widely used credentials that the base rules do not cover in full.
TOKEN_RULES = (
    SecretRule("github", "gh[opsur]_[A-Za-z0-9]+", min_chars=40),
    SecretRule("slack", "xox[abeoprs]-[A-Za-z0-9-]+", min_chars=15),
    SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
DEFAULT_RULES = BASE_RULES + TOKEN_RULES


class _Positions:
    """The positions of one rule: what each reads, which may come first, follow and be last."""

    def __init__(self, rule: SecretRule):
        self.reads: list[frozenset[int]] = []
        self.follow: list[set[int]] = []
        self._text, self._at, self._ignore_case = rule.pattern, 0, rule.ignore_case
        nullable, self.first, self.last = self._add(self._choice())
        if nullable or self._at != len(self._text):
            raise ValueError(f"rule {rule.name}: the pattern matches nothing at all or has an unknown form")

    def _peek(self) -> str:
        return self._text[self._at:self._at + 1]

    def _take(self) -> str:
        self._at += 1
        return self._text[self._at - 1]

    def _choice(self):
        options = [self._sequence()]
        while self._peek() == "|":
            self._take()
            options.append(self._sequence())
        return "any", options

    def _sequence(self):
        parts = []
        while self._peek() and self._peek() not in "|)":
            part = self._atom()
            while self._peek() and self._peek() in "?*+{":
                part = ("repeat", part, *self._bounds())
            parts.append(part)
        return "all", parts

    def _bounds(self) -> tuple[int, int | None]:
        sign = self._take()
        if sign != "{":
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[sign]
        end = self._text.index("}", self._at)
        low, comma, high = self._text[self._at:end].partition(",")
        self._at = end + 1
        return int(low), (int(high) if high else None) if comma else int(low)

    def _atom(self):
        sign = self._take()
        if sign == "(":
            inner = self._choice()
            self._take()
            return inner
        if sign != "[":
            return "read", self._cased({self._code(sign)})
        chars: set[int] = set()
        inverted = self._peek() == "^" and bool(self._take())
        while self._peek() != "]":
            low = high = self._code(self._take())
            if self._peek() == "-" and self._text[self._at + 1] != "]":
                self._take()
                high = self._code(self._take())
            chars.update(range(low, high + 1))
        self._take()
        return "read", frozenset(range(256)) - self._cased(chars) if inverted else self._cased(chars)

    def _code(self, sign: str) -> int:
        if sign != "\\":
            return ord(sign)
        if self._peek() == "x":
            self._at += 3
            return int(self._text[self._at - 2:self._at], 16)
        return ord(self._take())

    def _cased(self, chars: set[int]) -> frozenset[int]:
        if self._ignore_case:
            chars = chars | {ord(f(chr(c))) for c in chars if c < 128 for f in (str.lower, str.upper)}
        return frozenset(chars)

    def _add(self, node) -> tuple[bool, frozenset[int], frozenset[int]]:
        """Add a part's positions; return whether it can be empty, and its first and last positions."""
        kind, content, *bounds = node
        none: frozenset[int] = frozenset()
        if kind == "read":
            self.reads.append(content)
            self.follow.append(set())
            only = frozenset({len(self.reads) - 1})
            return False, only, only
        if kind == "any":
            parts = [self._add(part) for part in content]
            return (any(p[0] for p in parts), none.union(*(p[1] for p in parts)), none.union(*(p[2] for p in parts)))
        if kind == "repeat":
            low, high = bounds
            copies = [self._add(content) for _ in range(max(low, 1) if high is None else high)]
            if high is None:
                for p in copies[-1][2]:
                    self.follow[p] |= copies[-1][1]
            parts = [(empty or i >= low, first, last) for i, (empty, first, last) in enumerate(copies)]
        else:
            parts = [self._add(part) for part in content]
        nullable, first, last = True, none, none
        for part_nullable, part_first, part_last in parts:
            for p in last:
                self.follow[p] |= part_first
            first = first | part_first if nullable else first
            last = last | part_last if part_nullable else part_last
            nullable = nullable and part_nullable
        return nullable, first, last

    def after(self, positions: frozenset[int] | None, char: int) -> frozenset[int]:
        """Positions that can read ``char`` next; None stands for the start of a match."""
        following = self.first if positions is None else set().union(*(self.follow[p] for p in positions))
        return frozenset(p for p in following if char in self.reads[p])

    def start_of(self, data: bytes, end: int, floor: int) -> int:
        """Smallest start, not before ``floor``, of a match that ends at ``end``."""
        start, at = end, end - 1
        current = {p for p in self.last if data[at] in self.reads[p]}
        while current:
            if current & self.first:
                start = at
            at -= 1
            if at < floor:
                break
            current = {q for q in range(len(self.reads)) if data[at] in self.reads[q] and self.follow[q] & current}
        return start


class SecretAutomaton:
    """All rules compiled together; ``find`` returns a text's secrets."""

    def __init__(self, rules: tuple[SecretRule, ...] = DEFAULT_RULES):
        self.rules = rules
        self._positions = [_Positions(rule) for rule in rules]
        self._spans = [re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.ignore_case else 0)) for r in rules]
        self._compile()
        self._rows: list[list] | None = None

    def __getstate__(self):
        return self.__dict__ | {"_rows": None}

    def _step(self, rule: int, threads: tuple, char: int) -> tuple[tuple, bool]:
        """Read one character. ``threads``: for each start still possible, oldest first, where it stands.

        Returns the new threads and whether a match ended just before the character.
        """
        positions = self._positions[rule]
        matched = bool(threads) and bool(threads[0] & positions.last)

        def read(live: tuple) -> tuple:
            seen: set[int] = set()
            kept = []
            for thread in live:
                if new := positions.after(thread, char) - seen:
                    kept.append(new)
                    seen |= new
                    if new & positions.last:  # younger starts lie inside this match
                        break
            return tuple(kept)

        new = read(threads if matched else (*threads, None))
        ended = matched and not new
        if ended:
            new = read((None,))
        if any(t & positions.last for t in new[1:]) or matched and not ended and not new[0] & positions.last:
            raise ValueError(f"rule {self.rules[rule].name}: a match must stay one until it ends, oldest start first")
        return new, ended

    def _compile(self) -> None:
        alphabet: dict[tuple, int] = {}
        kind_of = np.empty(256, np.int64)
        for char in range(256):
            kind = tuple(char in reads for p in self._positions for reads in p.reads)
            kind_of[char] = alphabet.setdefault(kind, len(alphabet))
        examples = [int(np.argmax(kind_of == k)) for k in range(len(alphabet))]
        start = (tuple(() for _ in self.rules), ())
        number, queue, table = {start: 0}, [start], []
        step = cache(self._step)
        for threads, _ in queue:
            row = []
            for char in examples:
                steps = [step(r, t, char) for r, t in enumerate(threads)]
                state = (tuple(s[0] for s in steps), tuple(r for r, s in enumerate(steps) if s[1]))
                if state not in number:
                    number[state] = len(queue)
                    queue.append(state)
                row.append(number[state])
            table.append(row)
        table = np.array(table)
        at_end = [tuple(r for r, t in enumerate(threads) if t and t[0] & self._positions[r].last)
                  for threads, _ in queue]
        outputs: dict[tuple, int] = {}
        group = np.array([outputs.setdefault((ended, last), len(outputs))
                          for (_, ended), last in zip(queue, at_end, strict=True)])
        while True:  # split groups until all states of a group lead to the same groups
            _, first, finer = np.unique(np.column_stack([group, group[table]]), axis=0,
                                        return_index=True, return_inverse=True)
            finer = finer.reshape(-1)
            done, group = finer.max() == group.max(), finer
            if done:
                break
        self.transitions = group[table[first]][:, kind_of].astype(np.int32)
        self._ended = [queue[i][1] for i in first]
        self._at_end = [at_end[i] for i in first]
        self._start = int(group[0])

    def find(self, text: str | None) -> list[tuple[str, int, int]]:
        """(rule, start, end) of every secret, in code points, ordered by start and then by rule."""
        if not text:
            return []
        if self._rows is None:  # a state is the list of its next states, with what ended at index 256
            self._rows = [[] for _ in self._ended]
            for row, targets, ended, last in zip(self._rows, self.transitions.tolist(), self._ended, self._at_end,
                                                 strict=True):
                row.extend([self._rows[t] for t in targets])
                row.extend((ended, last))
        data = text.encode("latin-1", "one_byte_each")
        ends = []
        row = self._rows[self._start]
        for at, char in enumerate(data):
            row = row[char]
            if row[256]:
                ends.extend((rule, at) for rule in row[256])
        ends.extend((rule, len(data)) for rule in row[257])
        found, floor = [], [0] * len(self.rules)
        for rule, end in ends:
            start = self._positions[rule].start_of(data, end, floor[rule])
            floor[rule] = end
            match = self._spans[rule].fullmatch(text, start, end)
            if len(match[self.rules[rule].counted_group]) >= self.rules[rule].min_chars:
                found.append((start, rule, end))
        return [(self.rules[rule].name, start, end) for start, rule, end in sorted(found)]


def _one_byte_each(error: UnicodeEncodeError) -> tuple[bytes, int]:
    return b"\xff" * (error.end - error.start), error.end


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = DEFAULT_RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col`` and ``secrets`` (kind, start, end) of every row, repeated rows included.

    Starts and ends count code points of the whole text; the end is exclusive.
    A null or empty text has an empty list.
    """
    automaton = SecretAutomaton(rules)
    id_type = docs.schema[id_col].dataType.simpleString()
    secret = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import codecs
        codecs.register_error("one_byte_each", _one_byte_each)
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in automaton.find(text.as_py())]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(secret))], ["id", "secrets"])

    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        scan, f"id {id_type}, secrets array<struct<kind:string,start:int,end:int>>")
    return found.withColumnRenamed("id", id_col)


def secret_findings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts and a digest of the base kinds, and all spans as ``kind:start:end``."""
    found = find_secrets(load(spark, data_dir, "documents"))
    names = [rule.name for rule in BASE_RULES]

    def joined(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(name)).cast("long").alias(f"n_{name}") for name in names]
    return found.select("doc_id", *counts, F.sha2(joined(of_kinds(*names)).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
