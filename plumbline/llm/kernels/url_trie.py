"""A trie of URL rules, keyed by reversed host labels, then full path segments, then a prefix of the next segment."""

from collections.abc import Iterable

import pyarrow as pa

# The fields of a match, in order of precedence.
MATCH_TYPE = pa.struct(
    [
        ("labels", pa.int32()),
        ("path_length", pa.int32()),
        ("blocks", pa.bool_()),
        ("rule", pa.string()),
    ]
)


class UrlTrie:
    """Longest-prefix matcher for URL rules. Integer nodes and a flat edge dict keep it compact and avoid recursion."""

    def __init__(self, rules: Iterable[tuple[str, str, bool]]):
        self._edges: dict[tuple[int, str, str], int] = {}
        self._endings: dict[int, dict[str, tuple]] = {}
        for host, path, is_block_rule in rules:
            labels = host.split(".")[::-1] if host else []
            *segments, prefix = path.split("/")
            node = 0
            for edge in [
                *((".", label) for label in labels),
                *(("/", segment) for segment in segments),
            ]:
                node = self._edges.setdefault((node, *edge), len(self._edges) + 1)
            prefixes, match = self._endings.setdefault(node, {}), (
                len(labels),
                len(path),
                is_block_rule,
                host + path,
            )
            prefixes[prefix] = max(match, prefixes.get(prefix, match))
        self._lengths = {
            node: sorted({len(prefix) for prefix in prefixes})
            for node, prefixes in self._endings.items()
        }

    def longest_match(self, host: str, path: str) -> tuple | None:
        host_nodes = [0]
        for label in reversed(host.split(".")):
            if (node := self._edges.get((host_nodes[-1], ".", label))) is None:
                break
            host_nodes.append(node)
        segments = path.split("/")
        for node in reversed(host_nodes):
            if match := self._longest_path(node, segments):
                return match
        return None

    def _longest_path(self, node: int, segments: list[str]) -> tuple | None:
        match = None
        for segment in segments:
            for length in self._lengths.get(node, ()):
                match = self._endings[node].get(segment[:length], match)
            if (node := self._edges.get((node, "/", segment))) is None:
                break
        return match
