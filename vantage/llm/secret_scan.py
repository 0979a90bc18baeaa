"""Finding secrets in whole texts with one automaton for all rules.

Every rule is a head followed by a run of characters, such as ``AKIA[A-Z0-9]+``. The
automaton reads each byte once and reports where a rule's run ends; the rule's own
backward automaton then gives the start. Matches of a rule are the leftmost ones that
don't overlap, and those whose run is too short are dropped after they are matched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from vantage.llm.automaton import Automaton, backwards, compile_automaton, longest_match, parse


@dataclass(frozen=True)
class SecretRule:
    """``head`` then one or more characters of ``run``, kept if the run has ``least`` characters.

    ``scan_least`` is a shortest run to look for: more than 1 only where a match that is
    too short can't hide another one, which spares the scan from stopping at every word.
    """

    kind: str
    head: str
    run: str
    least: int
    scan_least: int = 1


def _either_case(letters: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in letters)


_NAMES = _either_case("(password|passwd|secret|token|api_?key)")

#: In the order in which equal starts are listed.
RULES = (
    SecretRule("assign", _NAMES + "[\"']?\\ *[:=]\\ *[\"']?", "[A-Za-z0-9+/_.=-]", 8),
    SecretRule("access", "AKIA", "[A-Z0-9]", 12),
    SecretRule("hex", "", "[0-9a-f]", 32, scan_least=9),
    SecretRule("github", "gh[pousr]_", "[A-Za-z0-9]", 36),
    SecretRule("jwt", "eyJ", "[A-Za-z0-9_.-]", 40),
    SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-", "-", 4),
)


@dataclass(frozen=True)
class Scanner:
    rules: tuple[SecretRule, ...]
    forward: Automaton
    heads: tuple[Automaton, ...]
    backward: tuple[Automaton, ...]


def compile_rules(rules: tuple[SecretRule, ...] = RULES) -> Scanner:
    """All rules as one automaton for the scan, and each rule's own for its start and head."""
    whole = [parse(f"{r.head}{r.run}{{{r.scan_least},}}") for r in rules]
    return Scanner(
        rules,
        compile_automaton(whole, anywhere=True),
        tuple(compile_automaton([parse(r.head)], anywhere=False) for r in rules),
        tuple(compile_automaton([backwards(node)], anywhere=False) for node in whole),
    )


def _ends(automaton: Automaton, data: bytes) -> list[tuple[int, int]]:
    """(end, rule) wherever a run of a rule stops, in one pass over the bytes."""
    table, state, accepts, first = automaton.table, automaton.start, automaton.accepts, automaton.first_accepting
    open_until: dict[int, int] = {}
    found: list[tuple[int, int]] = []
    for i, c in enumerate(data.translate(automaton.classes), 1):
        state = table[state + c]
        if state >= first:
            for rule in accepts[state]:
                if open_until.get(rule, i) < i - 1:
                    found.append((open_until[rule], rule))
                open_until[rule] = i
    return sorted([*found, *((end, rule) for rule, end in open_until.items())])


def find_secrets(text: str, scanner: Scanner) -> list[tuple[int, int, str]]:
    """(start, end, kind) in code points, by start and then in the order of the rules."""
    data, rules = text.encode("utf-8", "surrogatepass"), scanner.rules
    found, after = [], {}
    for end, k in _ends(scanner.forward, data):
        begin = after.get(k, 0)
        length = longest_match(scanner.backward[k], data[begin:end][::-1])
        if length < 0:
            continue
        after[k] = end
        head = longest_match(scanner.heads[k], data[end - length : end])
        if length - head >= rules[k].least:
            found.append((end - length, k, end))
    found.sort()
    spans, seen, chars = [], 0, 0
    for start, k, end in found:
        chars += len(data[seen:start].decode("utf-8", "surrogatepass"))
        seen = start
        spans.append((chars, chars + end - start, rules[k].kind))
    return spans


def scan_secrets(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: tuple[SecretRule, ...] = RULES
) -> DataFrame:
    """One row per document: its id and ``secrets``, an array of (start, end, kind) in code points.

    A NULL text counts as empty and has none. Documents are scanned where they are read.
    """
    scanner = compile_rules(rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            texts = (text.as_py() or "" for text in batch[1])
            found = [[{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(t, scanner)] for t in texts]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(found, kind)], names=["id", "secrets"])

    picked = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    id_type = picked.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, secrets array<struct<start: bigint, end: bigint, kind: string>>"
    return picked.mapInArrow(scan, schema).withColumnRenamed("id", id_column)
