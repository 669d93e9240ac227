"""Template language and chat formatting: folding, sandbox, exact reading back."""

import hashlib
import random

import pytest

from newsloom.llm import chat_format as C
from newsloom.llm import chat_template as T


def render(source, **names):
    return T.compile_template(source)(names).text


def test_language():
    assert render("a{{ x }}b{# c #}", x=1) == "a1b"
    assert render("{% for m in ms %}{{ loop.index0 }}{{ m['k'] | upper }}{% if not loop.last %}, {% endif %}{% endfor %}",
                  ms=[{"k": "a"}, {"k": "b"}]) == "0A, 1B"
    assert render("{% if x == 1 %}one{% elif x == 2 or x == 3 %}few{% else %}many{% endif %}", x=3) == "few"
    assert render("a  {%- if true -%}  b  {%- endif %} c") == "ab c"
    assert render("{{ 'it\\'s' ~ \"\\n\" ~ (x | trim) | length }}", x=" ab ") == "it's\n2"


def test_constants_fold_to_plain_text():
    tree = T.fold(T.parse("a{{ 'b' ~ 1 }}{% if not false and 'x' == 'x' %}c{% else %}{{ y }}{% endif %}d"))
    assert tree == (T.Text("ab1cd"),)
    loop = T.fold(T.parse("{% for m in ms %}{{ '<' | escape }}{{ m }}{% endfor %}"))
    assert loop[0].body == (T.Text("\\<"), T.Output(T.Name("m")))


def test_nothing_but_mappings_is_reachable():
    assert render("{{ x.__class__ }}{{ x.upper }}{{ missing.a.b }}", x="text") == ""
    for bad in ("{{ x() }}", "{{ x | eval }}", "{% import os %}", "{% if x %}", "{{ x", "{{ 'a }}", "{% endfor %}", "{{ a b }}"):
        if bad == "{{ x":
            assert render(bad) == bad
        else:
            with pytest.raises(T.TemplateError):
                T.compile_template(bad)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_conversation_reads_back(spark):
    # Made-up turns that imitate control strings and escapes.
    rnd = random.Random(8)
    parts = ["<turn>", "</turn>\n", "<text>", "\\", "\\<", "\\\\", "assistant", "\n", "é", "🙂", " ", "{{ x }}", "{% endif %}"]
    rows = [(c, t, rnd.choice(["user", "assistant", "system", None, "a<b", "x\ny"]),
             rnd.choice([None, "", "".join(rnd.choice(parts) for _ in range(rnd.randint(1, 40)))]))
            for c in range(60) for t in range(rnd.randint(1, 9))]
    rows += [(61, 0, "assistant", "long " * 50_000), (None, 0, "user", "no id"), (62, None, "assistant", "first"),
             (62, 0, "assistant", "b"), (62, 0, "assistant", "a"), (62, 0, "assistant", "a")]
    shuffled = rnd.sample(rows, len(rows))
    turns = spark.createDataFrame([(*r, 1) for r in shuffled], "conv_id long, turn long, role string, text string, id int")
    formatted = C.format_conversations(turns)
    got = {r.conv_id: r for r in formatted.select("conv_id", "formatted", "loss_spans",
                                                   C.read_back("formatted", "loss_spans").alias("r")).collect()}
    assert set(got) == {c for c, *_ in rows}
    for conv, row in got.items():
        mine = sorted(((t if t is not None else -1, role or "", text or "") for c, t, role, text in rows if c == conv))
        assert C.read_turns(row.formatted) == [(role, text) for _, role, text in mine]
        learned = "".join(text for _, role, text in mine if role == "assistant")
        assert row.r.asDict() == {
            "n_turns": len(mine), "turns_sha256": digest("".join(f"{r}\n{t}\n" for _, r, t in mine)),
            "loss_chars": len(learned), "loss_sha256": digest(learned), "formatted_chars": len(row.formatted)}
    assert C.format_conversations(turns.limit(0)).collect() == []
