"""Extract the literal substrings required for a regular expression to match."""

import re

# Matches an escaped or plain literal, a character class or a metacharacter, followed by an optional quantifier.
_REGEX_TOKEN = re.compile(
    r"(?:(?P<literal>\\[^A-Za-z0-9]|[^\\\[(){}|.^$*+?])|\\[dDsSwWbB]|\[\^?\]?(?:\\[^Q]|[^\[\]\\])*\]|[.^$]"
    r"|(?P<open>\((?:\?:|(?!\?)))|(?P<close>\))|(?P<bar>\|))(?P<times>(?:[*+?]|\{\d+(?:,\d*)?\})[?+]?)?"
)
_MAX_ALTERNATIVES = 16


def extract_required_literals(pattern: str) -> list[list[str]]:
    """Return lists of literals such that every match contains all the literals of at least one list.

    ``a+bc.*(d|e)`` yields ``[["a", "bc", "d"], ["a", "bc", "e"]]``. Requiring fewer literals is always safe, so a
    pattern with flags, lookarounds or unsupported escapes yields ``[[]]`` (no required literals).
    """
    tokens = list(_REGEX_TOKEN.finditer(pattern))
    if sum(len(token[0]) for token in tokens) < len(pattern):
        return [[]]
    # One entry per open group: the paths (lists of literals) through its completed branches and its current branch.
    stack = [([], [[""]])]
    for token in tokens:
        quantifier = token["times"] or ""
        is_optional = quantifier.startswith(("*", "?", "{0"))
        if token["open"]:
            stack.append(([], [[""]]))
            continue
        completed, paths = stack.pop()
        if token["bar"]:
            completed, paths = completed + paths, [[""]]
        elif token["close"]:
            group_paths, (completed, paths) = completed + paths, stack.pop()
            group_paths = (
                [[]]
                if is_optional or len(group_paths) * len(paths) > _MAX_ALTERNATIVES
                else group_paths
            )
            paths = [
                [*path, *group_path, ""] for path in paths for group_path in group_paths
            ]
        else:
            char = token["literal"][-1] if token["literal"] and not is_optional else ""
            paths = [
                [
                    *path[:-1],
                    path[-1] + char,
                    *([] if char and not quantifier else [""]),
                ]
                for path in paths
            ]
        stack.append((completed, paths))
    [(completed, paths)] = stack
    return [[literal for literal in path if literal] for path in completed + paths]
