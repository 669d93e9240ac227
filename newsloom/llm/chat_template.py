"""A small, sandboxed template language for chat formats, compiled to Python closures.

Source text is cut into plain text and tags, parsed into a tree, simplified by
evaluating everything constant, and turned into nested closures that write into
a :class:`Page`.  Supported are::

    {{ expression }}                      output
    {% for x in expression %}...{% endfor %}      with loop.first, loop.last, loop.index0
    {% if e %}...{% elif e %}...{% else %}...{% endif %}
    {% generation %}...{% endgeneration %}        text a model learns to write
    {# comment #}

Expressions are strings, integers, ``true``, ``false``, ``none``, names,
``x.key`` and ``x['key']``, ``==``, ``!=``, ``not``, ``and``, ``or``, ``~`` for
joining text, parentheses, and ``| filter``.  A template reaches nothing but
the mappings and lists it is given: keys are looked up in mappings only, there
are no calls, and the filters are those in :data:`FILTERS`.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

#: ``escape`` puts a backslash before each character that can start a control mark, and before backslashes.
ESCAPED = re.compile(r"[\\<]")
FILTERS: dict[str, Callable[[str], object]] = {
    "escape": lambda s: ESCAPED.sub(r"\\\g<0>", s),
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "length": len,
}


class TemplateError(ValueError):
    """The template is not well formed."""


def unescape(text: str) -> str:
    """Undo the ``escape`` filter."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


@dataclass
class Page:
    """Rendered text, with the character ranges written inside generation blocks."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        return "".join(self.parts)


# The tree. Expressions are Const, Name, Key, Apply; statements are Text, Output, Loop, Choice, Generated.


@dataclass(frozen=True)
class Const:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Key:
    of: object
    key: object


@dataclass(frozen=True)
class Apply:
    """A function without side effects over argument expressions; all can be folded."""

    function: Callable
    args: tuple


@dataclass(frozen=True)
class Text:
    text: str


@dataclass(frozen=True)
class Output:
    value: object


@dataclass(frozen=True)
class Loop:
    name: str
    over: object
    body: tuple


@dataclass(frozen=True)
class Choice:
    test: object
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Generated:
    body: tuple


def as_text(value: object) -> str:
    return "" if value is None else str(value)


def _filter(name: str) -> Callable:
    if name not in FILTERS:
        raise TemplateError(f"unknown filter {name!r}")
    return lambda value: FILTERS[name](as_text(value))


# Parsing

_TAG = re.compile(r"\{\{-?(?P<out>.*?)-?\}\}|\{%-?(?P<tag>.*?)-?%\}|\{#.*?#\}", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:(?P<string>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)"""
                    r"""|(?P<sign>==|!=|[().\[\]|~]))""", re.DOTALL)
_STRING_MARKS = {"n": "\n", "t": "\t"}
_WORDS = {"true": True, "false": False, "none": None}


class _Expression:
    """Recursive descent over the tokens of one tag."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.rstrip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()

    def next_is(self, *texts: str) -> bool:
        return bool(self.tokens) and self.tokens[0][0] != "string" and self.tokens[0][1] in texts

    def take(self, kind: str | None = None, text: str | None = None) -> str:
        if not self.tokens or kind not in (None, self.tokens[0][0]) or text not in (None, self.tokens[0][1]):
            raise TemplateError(f"expected {text or kind or 'more'}")
        return self.tokens.pop(0)[1]

    def whole(self):
        value = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return value

    def _chain(self, word: str, part: Callable, function: Callable):
        value = part()
        while self.next_is(word):
            self.take()
            value = Apply(function, (value, part()))
        return value

    def either(self):
        return self._chain("or", self.both, lambda a, b: a or b)

    def both(self):
        return self._chain("and", self.negated, lambda a, b: a and b)

    def negated(self):
        if self.next_is("not"):
            self.take()
            return Apply(lambda a: not a, (self.negated(),))
        value = self.joined()
        if self.next_is("==", "!="):
            same = self.take() == "=="
            return Apply(lambda a, b: (a == b) is same, (value, self.joined()))
        return value

    def joined(self):
        return self._chain("~", self.filtered, lambda a, b: as_text(a) + as_text(b))

    def filtered(self):
        value = self.single()
        while self.next_is("|"):
            self.take()
            value = Apply(_filter(self.take("name")), (value,))
        return value

    def single(self):
        kind, text = self.tokens[0] if self.tokens else (None, None)
        if kind == "string":
            self.take()
            value = Const(re.sub(r"\\(.)", lambda m: _STRING_MARKS.get(m[1], m[1]), text[1:-1], flags=re.DOTALL))
        elif kind == "number":
            value = Const(int(self.take()))
        elif kind == "name":
            self.take()
            value = Const(_WORDS[text]) if text in _WORDS else Name(text)
        else:
            self.take("sign", "(")
            value = self.either()
            self.take("sign", ")")
        while self.next_is(".", "["):
            if self.take() == ".":
                value = Key(value, Const(self.take("name")))
            else:
                value = Key(value, self.either())
                self.take("sign", "]")
        return value


def parse(source: str) -> tuple:
    """The statements of a template."""
    pieces, at = [], 0
    for tag in _TAG.finditer(source):
        before = source[at:tag.start()]
        # A minus inside a tag removes the white space on that side of it.
        if pieces and pieces[-1][0] == "trim":
            pieces.pop()
            before = before.lstrip()
        pieces.append(("text", before.rstrip() if tag[0][2] == "-" else before))
        pieces += [(kind, text.strip()) for kind, text in tag.groupdict().items() if text is not None]
        if tag[0][-3] == "-":
            pieces.append(("trim", ""))
        at = tag.end()
    rest = source[at:]
    if pieces and pieces[-1][0] == "trim":
        pieces.pop()
        rest = rest.lstrip()
    pieces.append(("text", rest))
    body, stopped_by = _block(pieces, ())
    assert not stopped_by
    return body


def _block(pieces: list, ends: tuple[str, ...]) -> tuple[tuple, str]:
    """Statements up to a tag whose first word is in ``ends``, and that tag."""
    body = []
    while pieces:
        kind, text = pieces.pop(0)
        word, _, rest = text.partition(" ")
        if kind == "text":
            body.append(Text(text))
        elif kind == "out":
            body.append(Output(_Expression(text).whole()))
        elif word in ends:
            return tuple(body), text
        elif word == "for":
            head = re.fullmatch(r"(\w+)\s+in\s+(.+)", rest, re.DOTALL)
            if not head:
                raise TemplateError(f"cannot read {text!r}")
            inner, _ = _block(pieces, ("endfor",))
            body.append(Loop(head[1], _Expression(head[2]).whole(), inner))
        elif word == "if":
            body.append(_choice(pieces, rest))
        elif word == "generation":
            body.append(Generated(_block(pieces, ("endgeneration",))[0]))
        else:
            raise TemplateError(f"unexpected tag {text!r}")
    if ends:
        raise TemplateError(f"missing {ends[-1]}")
    return tuple(body), ""


def _choice(pieces: list, test: str) -> Choice:
    then, stop = _block(pieces, ("elif", "else", "endif"))
    otherwise: tuple = ()
    if stop.startswith("elif"):
        otherwise = (_choice(pieces, stop[4:]),)
    elif stop == "else":
        otherwise, _ = _block(pieces, ("endif",))
    return Choice(_Expression(test).whole(), then, otherwise)


# Folding


def fold_value(node):
    """An expression with every constant part evaluated."""
    if isinstance(node, Key):
        return Key(fold_value(node.of), fold_value(node.key))
    if isinstance(node, Apply):
        args = tuple(fold_value(a) for a in node.args)
        if all(isinstance(a, Const) for a in args):
            return Const(node.function(*(a.value for a in args)))
        return Apply(node.function, args)
    return node


def fold(body: tuple) -> tuple:
    """Statements with constant output as text, decided branches resolved and neighbouring text joined."""
    done: list = []

    def add(node) -> None:
        if isinstance(node, Text) and done and isinstance(done[-1], Text):
            done[-1] = Text(done[-1].text + node.text)
        elif node != Text(""):
            done.append(node)

    for node in body:
        if isinstance(node, Output):
            value = fold_value(node.value)
            add(Text(as_text(value.value)) if isinstance(value, Const) else Output(value))
        elif isinstance(node, Choice):
            test = fold_value(node.test)
            if isinstance(test, Const):
                for inner in fold(node.then if test.value else node.otherwise):
                    add(inner)
            else:
                add(Choice(test, fold(node.then), fold(node.otherwise)))
        elif isinstance(node, Loop):
            add(Loop(node.name, fold_value(node.over), fold(node.body)))
        elif isinstance(node, Generated):
            add(Generated(fold(node.body)))
        else:
            add(node)
    return tuple(done)


# Closures


def _value(node) -> Callable[[dict], object]:
    if isinstance(node, Const):
        return lambda names, value=node.value: value
    if isinstance(node, Name):
        return lambda names, name=node.name: names.get(name)
    if isinstance(node, Key):
        of, key = _value(node.of), _value(node.key)

        def look_up(names):
            found = of(names)
            return found.get(key(names)) if isinstance(found, Mapping) else None

        return look_up
    args, function = [_value(a) for a in node.args], node.function
    if len(args) == 1:
        return lambda names, only=args[0]: function(only(names))
    return lambda names: function(*(a(names) for a in args))


def _statements(body: tuple) -> Callable[[dict, Page], None]:
    steps = [_statement(node) for node in body]

    def run(names: dict, page: Page) -> None:
        for step in steps:
            step(names, page)

    return run


def _statement(node) -> Callable[[dict, Page], None]:
    if isinstance(node, Text):
        return lambda names, page, text=node.text: page.write(text)
    if isinstance(node, Output):
        return lambda names, page, value=_value(node.value): page.write(as_text(value(names)))
    if isinstance(node, Choice):
        test, then, otherwise = _value(node.test), _statements(node.then), _statements(node.otherwise)
        return lambda names, page: (then if test(names) else otherwise)(names, page)
    inner = _statements(node.body)
    if isinstance(node, Generated):

        def mark(names: dict, page: Page) -> None:
            start = page.length
            inner(names, page)
            page.generated.append((start, page.length))

        return mark
    over = _value(node.over)

    def repeat(names: dict, page: Page) -> None:
        items = over(names)
        items = items if isinstance(items, (list, tuple)) else []
        for i, item in enumerate(items):
            loop = {"index0": i, "first": i == 0, "last": i == len(items) - 1}
            inner({**names, node.name: item, "loop": loop}, page)

    return repeat


def compile_template(source: str) -> Callable[[dict], Page]:
    """A function from a mapping of names to the rendered :class:`Page`."""
    run = _statements(fold(parse(source)))

    def render(names: dict) -> Page:
        page = Page()
        run(names, page)
        return page

    return render
