"""Static evaluation of a recipe's top-level shell variables, using constant folding in Spark.

Statements outside functions are folded into a map from variable name to an array of words; a scalar
is a single-element array. Assignments, ``+=``, arrays, parameter expansion, string tests, ``&&``,
``||`` and ``if`` are supported. Any value that requires running a command is unknown and represented
as null, which propagates to values derived from it or assigned under a condition that depends on it.
In an array, a null represents any number of unknown words, so the other elements remain known. The
entire result is unknown if the end of a function cannot be determined or the recipe sets an
unsupported variable attribute.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinfold.functions.text import let, matches

NAME = r"[A-Za-z_][A-Za-z0-9_]*"
QUOTED = r"""'[^']*+'|"(?:[^"\\]++|\\.)*+\""""
NESTED = rf"(?:{QUOTED}|`[^`]*+`|\$\{{[^}}]*+\}}|\\.)"
COMMENT = r"(?<![^\s;(])#[^\n]*+"
PARENTHESES = rf"\((?:{NESTED}|{COMMENT}|\([^()]*+\)|[^()])*+\)"
WORD = rf"(?:{NESTED}|{PARENTHESES}|\S)++"
KEYWORD = r"(?:if|elif|then|else|do)(?=\s)"
COMMAND = rf"(?:{NESTED}|{PARENTHESES}|\[\[.*?\]\]|(?!&&|\|\||\s#)[^;\n])++"
STATEMENT = rf"(?s){COMMENT}|(&&|\|\||{KEYWORD}|(?=\S){COMMAND})"
FUNCTION_HEAD = r"(?:^|(?<=;))[ \t]*(?:function[ \t]+{name}(?:[ \t]*\([ \t]*\)|(?=\s))|{name}[ \t]*\([ \t]*\))"
ANY_FUNCTION_HEAD = "(?msd)" + FUNCTION_HEAD.format(name=r"[\w@.+-]++")
HERE_DOCUMENT = r"""(?msd)^([^#\n]*?(?<!<)<<-?[ \t]*['"\\]?(\w++)[^\n]*+)\n.*?^\t*\2$"""
OPENING_BRACE = r"(?<![^\s;&|()])\{(?=\s)"
CLOSING_BRACE = r"(?:[;&\n)]|(?<=[\s;]\})[ \t])[ \t]*+\}(?![^\s;&|<>)])"

# Case patterns have unmatched parentheses, so the end of a subshell containing them cannot be reliably found.
SUBSHELL = rf"\((?:{NESTED}|{COMMENT}|\([^()]*+\)|(?!\bcase\s)[^()])*+\)"
# Tokenize a script into block boundaries (braces and function headers), the text between them, and unmatched quotes.
BLOCK_BOUNDARY = rf"{ANY_FUNCTION_HEAD}\s*+(?:{OPENING_BRACE}|{SUBSHELL})|{OPENING_BRACE}|{CLOSING_BRACE}"
SCRIPT_TOKEN = rf"""{BLOCK_BOUNDARY}|(?:(?!{BLOCK_BOUNDARY})(?:{NESTED}|{COMMENT}|\w++|[^'"]))++|."""

# A function that could not be stripped, or an attribute that alters assigned values, makes all values unknown.
UNSUPPORTED_SYNTAX = rf"{ANY_FUNCTION_HEAD}|^[^#\n]*?\b(?:declare|typeset)(?:[ \t]+[-+]\w+)*[ \t]+-\w*[Acilnu]"

ASSIGNMENT = rf"(?s)\A(?:(?:export|readonly|declare(?: -[agrx]+)?)\s+)?({NAME})(\+?)=({WORD})?\s*\z"
PARAMETER = rf"(?s)\A\$\{{?({NAME})(?:\[([@*]|[0-9]{{1,9}})\])?(:-|:\+|##?|%%?|//?|\^\^|,,)?([^}}]*)\}}?\z"
STRING_TEST = rf"(?s)\A(?:\[\[?|test)\s+(?:(-[nz])|({WORD})\s+(==?|!=))\s+({WORD})(?:\s+\]\]?)?\s*\z"
OPENS_LOOP = r"\A(?:(?:for|while|until|case)\s|\{(?:\s|\z))"
CLOSES_BLOCK = r"\A(?:fi|done|esac|\})(?:\s|\z)"
OPAQUE_COMMAND = (
    r"\A(?:eval|source|\.|read|mapfile|readarray|getopts|let|builtin|command(?!\s+-[vV])|return|exit)(?:\s|\z)"
    r"|\Aprintf\s+-v|\A\(\(|<<"
)
CONNECTIVES = ("&&", "||", "then")

# Sentinel map key that holds the default value for unassigned variables.
UNSET = ""


def _concat_strings(strings: Column) -> Column:
    return F.aggregate(strings, F.lit(""), lambda acc, part: F.concat(acc, part))


def _or_unknown(words: Column) -> Column:
    return F.coalesce(words, F.array(F.lit(None)))


def known_elements(variables: Column, name: Column) -> Column:
    """Return a variable's elements, with nulls for unknown values.

    Unassigned uppercase variables are assumed to come from the build environment and are unknown.
    """
    default = F.when(~name.rlike(r"\A[A-Z][A-Z0-9_]*\z"), variables[UNSET])
    return _or_unknown(
        F.when(F.map_contains_key(variables, name), variables[name]).otherwise(default)
    )


def elements(variables: Column, name: Column) -> Column:
    """Return a variable's elements, or null if any are unknown."""
    return let(
        known_elements(variables, name),
        lambda words: F.when(F.array_compact(words) == words, words),
    )


def scalar(variables: Column, name: Column) -> Column:
    """Return the value that ``$name`` expands to."""
    return F.array_join(F.slice(elements(variables, name), 1, 1), "")


def _apply_expansion_operator(
    value: Column, operator: Column, operand: Column
) -> Column:
    """Apply the operator of a ``${name<operator><operand>}`` expansion."""

    def glob_to_regex(glob: Column, prefix: str, star: str, suffix: str) -> Column:
        translated = F.replace(
            F.replace(glob, F.lit("?"), F.lit(r"\E.\Q")),
            F.lit("*"),
            F.lit(rf"\E{star}\Q"),
        )
        return F.concat(F.lit(rf"(?s){prefix}\Q"), translated, F.lit(rf"\E{suffix}"))

    search_glob = F.substring_index(operand, "/", 1)
    replacement = F.regexp_extract(operand, r"(?s)/(.*)", 1)
    first_match_regex = glob_to_regex(search_glob, r"\A(?<kept>.*?)", ".*", "")
    return (
        F.when(operand.rlike(r"""[$`'"\\\[&]"""), None)
        .when(operator == "", F.when(operand == "", value))
        .when(operator == ":-", F.when(value == "", operand).otherwise(value))
        .when(operator == ":+", F.when(value != "", operand).otherwise(value))
        .when(operator == "^^", F.when(operand == "", F.upper(value)))
        .when(operator == ",,", F.when(operand == "", F.lower(value)))
        .when(
            operator == "#",
            F.regexp_replace(value, glob_to_regex(operand, r"\A", ".*?", ""), ""),
        )
        .when(
            operator == "##",
            F.regexp_replace(value, glob_to_regex(operand, r"\A", ".*", ""), ""),
        )
        .when(
            operator == "%",
            F.regexp_replace(
                value, glob_to_regex(operand, r"\A(.*)", ".*", r"\z"), "$1"
            ),
        )
        .when(
            operator == "%%",
            F.regexp_replace(
                value, glob_to_regex(operand, r"\A(.*?)", ".*", r"\z"), "$1"
            ),
        )
        .when(search_glob.rlike(r"\A(?:[#%]|\**\z)"), None)
        .when(
            operator == "//",
            F.regexp_replace(
                value, glob_to_regex(search_glob, "", ".*", ""), replacement
            ),
        )
        .otherwise(
            F.regexp_replace(
                value, first_match_regex, F.concat(F.lit("${kept}"), replacement)
            )
        )
    )


def _expand_parameter(variables: Column, expansion: Column) -> Column:
    name, index, operator, operand = (
        F.regexp_extract(expansion, PARAMETER, group) for group in (1, 2, 3, 4)
    )
    words = elements(variables, name)
    selected = F.when(index.isin("@", "*"), words).otherwise(
        F.slice(words, F.zeroifnull(index.try_cast("int")) + 1, 1)
    )
    is_supported = (name != "") & ~(index.isin("@", "*") & (operator != ""))
    return F.when(
        is_supported,
        let(
            F.array_join(selected, " "),
            lambda value: _apply_expansion_operator(value, operator, operand),
        ),
    )


def _expand_word(variables: Column, word: Column) -> Column:
    """Apply parameter expansion and quote removal to a shell word."""

    def expand_token(token: Column) -> Column:
        return (
            F.when(token.startswith("$"), _expand_parameter(variables, token))
            .when(token.rlike(r"""\A\\[$`"\\]"""), F.substr(token, F.lit(2)))
            .when(~token.rlike(r"\A[`\\]"), token)
        )

    def expand_segment(segment: Column) -> Column:
        unquoted = F.regexp_replace(segment, r"""(?s)\A(["'])(.*)\1\z""", "$2")
        tokens = matches(unquoted, rf"(?s)\$\{{[^}}]*+\}}|\${NAME}|\\.|[^$`\\]++|.")
        return F.when(segment.startswith("'"), unquoted).otherwise(
            _concat_strings(F.transform(tokens, expand_token))
        )

    segments = matches(word, rf"""(?s){QUOTED}|(?:\$\{{[^}}]*+\}}|\\.|[^'"])++""")
    return _concat_strings(F.transform(segments, expand_segment))


def _operands(statement: Column) -> Column:
    """Extract the words to expand: an assignment's values or a string test's two operands."""
    raw_value = F.regexp_extract(statement, ASSIGNMENT, 3)
    array_words = matches(
        F.regexp_extract(raw_value, r"(?s)\A\((.*)\)\z", 1),
        rf"(?s){COMMENT}|({WORD})",
        1,
    )
    return (
        F.when(
            statement.rlike(STRING_TEST),
            F.array(*(F.regexp_extract(statement, STRING_TEST, g) for g in (2, 4))),
        )
        .when(raw_value.startswith("("), F.array_remove(array_words, ""))
        .otherwise(F.array(raw_value))
    )


def _array_items(variables: Column, word: Column, value: Column) -> Column:
    """Return the elements produced by one word of an array literal, given its expanded value."""
    array_name = F.regexp_extract(word, rf'\A("?)\$\{{({NAME})\[@\]\}}\1\z', 2)
    unquoted = F.regexp_replace(word, rf"(?s){QUOTED}|\$\{{[^}}]*+\}}", "")
    prefix, choices, suffix = (
        F.regexp_extract(value, r"\A([^{}]*)\{([^{}]*,[^{}]*)\}([^{}]*)\z", g)
        for g in (1, 2, 3)
    )
    brace_expansion = F.transform(
        F.split(choices, ","), lambda choice: F.concat(prefix, choice, suffix)
    )
    return (
        F.when(array_name != "", known_elements(variables, array_name))
        .when(word.contains("[@]"), None)
        .when(unquoted.contains("{"), F.when(choices != "", brace_expansion))
        .when(word.rlike("['\"]"), F.when(value.isNotNull(), F.array(value)))
        .otherwise(matches(value, r"\S+"))
    )


def _evaluate_assignment(
    variables: Column,
    statement: Column,
    words: Column,
    values: Column,
    is_executed: Column,
) -> Column:
    """Return a variable's elements after an assignment.

    An array append preserves the existing elements even when ``is_executed`` is unknown.
    """
    existing = known_elements(variables, F.regexp_extract(statement, ASSIGNMENT, 1))
    is_append = F.regexp_extract(statement, ASSIGNMENT, 2) == "+"
    is_array = F.regexp_extract(statement, ASSIGNMENT, 3).startswith("(")
    items = F.flatten(
        F.zip_with(
            words,
            values,
            lambda word, value: _or_unknown(_array_items(variables, word, value)),
        )
    )
    head = F.concat(
        F.when(is_append, _concat_strings(F.slice(existing, 1, 1))).otherwise(""),
        values[0],
    )
    tail = F.filter(existing, lambda _, index: index > 0)
    retained = F.when(is_append, existing).otherwise(F.array())
    return F.when(
        is_array, F.concat(retained, _or_unknown(F.when(is_executed, items)))
    ).when(is_executed, F.concat(F.array(head), tail))


def _succeeds(statement: Column, values: Column) -> Column:
    """Return whether a statement exits successfully, or null if unknown."""
    operator = F.concat(
        F.regexp_extract(statement, STRING_TEST, 1),
        F.regexp_extract(statement, STRING_TEST, 3),
    )
    left, right = F.get(values, 0), F.get(values, 1)
    # Outside [[ ]], word splitting changes the test if an unquoted expansion is empty or contains whitespace.
    may_split = ~statement.startswith("[[") & statement.rlike(r"\s\$")
    return (
        F.when(statement.rlike(r"\A(?:true|:)\s*\z"), True)
        .when(statement.rlike(r"\Afalse\s*\z"), False)
        .when(
            statement.rlike(ASSIGNMENT),
            F.when(F.forall(values, lambda value: value.isNotNull()), True),
        )
        .when(
            may_split
            & ~(
                right.rlike(r"\A\S+\z")
                & (operator.startswith("-") | left.rlike(r"\A\S+\z"))
            ),
            None,
        )
        .when(operator.isin("-n", "-z"), (right == "") == (operator == "-z"))
        .when(
            (operator != "") & ~right.rlike(r"[*?\[(]"),
            (left == right) == (operator != "!="),
        )
    )


def _set_variables(variables: Column, names: Column, value: Column) -> Column:
    unchanged = F.map_filter(variables, lambda name, _: ~F.array_contains(names, name))
    return F.map_concat(
        unchanged, F.map_from_arrays(names, F.array_repeat(value, F.size(names)))
    )


def _execute(state: Column, statement: Column, words: Column, values: Column) -> Column:
    """Return the state after a simple statement, accounting for conditional execution."""
    variables = state["variables"]
    is_executed = state["gate"] & F.forall(
        state["blocks"], lambda block: block["active"]
    )
    target_names = F.when(
        statement.rlike(r"\A(?:unset|for)\s"), matches(statement, rf"\s({NAME})", 1)
    ).otherwise(matches(statement, rf"({NAME})(?:\[[^\]]*\])?[+:]?=", 1))
    assigned_value = _evaluate_assignment(
        variables, statement, words, values, is_executed
    )
    updated_variables = (
        F.when(~is_executed, variables)
        .when(
            statement.rlike(ASSIGNMENT),
            _set_variables(variables, F.slice(target_names, 1, 1), assigned_value),
        )
        .when(
            statement.rlike(OPAQUE_COMMAND),
            _set_variables(variables, F.map_keys(variables), F.lit(None)),
        )
        .otherwise(
            _set_variables(variables, F.array_distinct(target_names), F.lit(None))
        )
    )
    status = F.when(state["gate"], _succeeds(statement, values)).when(
        ~state["gate"], state["status"]
    )
    return _make_state(updated_variables, state["blocks"], status)


def _make_state(
    variables: Column,
    blocks: Column,
    status: Column,
    should_execute: Column | bool = True,
) -> Column:
    """Build the evaluator's state struct.

    ``blocks`` is the stack of open blocks, innermost first. ``should_execute`` is stored in the
    ``gate`` field and is false when ``&&`` or ``||`` short-circuits the next statement.
    """
    state = F.struct(variables, blocks, status, F.lit(should_execute))
    return state.cast(
        "struct<variables: map<string, array<string>>, blocks: array<struct<active: boolean, taken: boolean>>,"
        " status: boolean, gate: boolean>"
    )


def _step(state: Column, statement: Column) -> Column:
    blocks, status = state["blocks"], state["status"]
    outer_blocks = F.filter(blocks, lambda _, depth: depth > 0)
    branch_taken = F.get(blocks, 0)["taken"]

    def push_block(
        stack: Column, active: Column | bool | None, taken: Column | bool | None
    ) -> Column:
        block = F.struct(
            F.lit(active).cast("boolean").alias("active"),
            F.lit(taken).cast("boolean").alias("taken"),
        )
        return F.concat(F.array(block), stack)

    updated_blocks = (
        F.when(statement == "if", push_block(blocks, True, False))
        .when(
            statement == "then",
            push_block(outer_blocks, ~branch_taken & status, branch_taken | status),
        )
        .when(
            statement.isin("elif", "else"),
            push_block(outer_blocks, ~branch_taken, branch_taken),
        )
        .when(statement.rlike(CLOSES_BLOCK), outer_blocks)
        .when(statement.rlike(OPENS_LOOP), push_block(blocks, None, None))
        .otherwise(blocks)
    )
    entry_state = _make_state(state["variables"], updated_blocks, status, state["gate"])

    def execute(current: Column, words: Column) -> Column:
        values = F.transform(
            words, lambda word: _expand_word(current["variables"], word)
        )
        return let(
            values, lambda expanded: _execute(current, statement, words, expanded)
        )

    return F.when(
        statement.isin("&&", "||"),
        _make_state(state["variables"], blocks, status, status == (statement == "&&")),
    ).otherwise(
        let(
            entry_state,
            lambda current: let(
                _operands(statement), lambda words: execute(current, words)
            ),
        )
    )


def _first_word(code: Column) -> Column:
    return F.regexp_extract(code, r"\A\s*(?:function\s+)?([^\s(){]+)", 1)


def _relevant_statements(facts: Column) -> Column:
    """Prune unused assignments and treat calls to recipe-defined functions as opaque commands."""
    statements = facts["statements"]

    def is_relevant(statement: Column, index: Column) -> Column:
        target = F.regexp_extract(statement, ASSIGNMENT, 1)
        is_chained = F.get(statements, index - 1).isin(*CONNECTIVES) | F.get(
            statements, index + 1
        ).isin(*CONNECTIVES)
        return (target == "") | F.array_contains(facts["read"], target) | is_chained

    def replace_call_with_eval(statement: Column) -> Column:
        return F.when(
            F.array_contains(facts["functions"], _first_word(statement)), "eval"
        ).otherwise(statement)

    return F.transform(F.filter(statements, is_relevant), replace_call_with_eval)


def _strip_functions(script: Column) -> Column:
    """Remove function definitions by tracking brace depth. Return null if a function's end cannot be determined."""

    def consume_token(state: Column, token: Column) -> Column:
        text, depth = state["text"], state["depth"]
        is_function = token.rlike(rf"\A{ANY_FUNCTION_HEAD}\s*+(?:\{{|{SUBSHELL})\z")
        opens = F.when(is_function, token.endswith("{")).otherwise(
            (depth > 0) & (token == "{")
        )
        closes = (depth > 0) & token.rlike(r"\A[;&\s)][ \t]*\}\z")
        updated_text = F.when((depth == 0) & ~is_function, F.concat(text, token)).when(
            ~token.isin("'", '"'), text
        )
        return F.struct(
            updated_text.alias("text"),
            (depth + opens.cast("int") - closes.cast("int")).alias("depth"),
        )

    initial_state = F.struct(F.lit("").alias("text"), F.lit(0).alias("depth"))
    return F.aggregate(
        matches(script, SCRIPT_TOKEN),
        initial_state,
        consume_token,
        lambda acc: F.when(acc["depth"] == 0, acc["text"]),
    )


def defines_function(text: Column, name: str) -> Column:
    """Return whether a recipe defines the named shell function."""
    return text.rlike("(?md)" + FUNCTION_HEAD.format(name=name))


def final_variables(text: Column, variable_names: Sequence[str]) -> Column:
    """Evaluate a recipe's top-level statements to resolve ``variable_names``.

    Read the resulting map with accessors such as :func:`scalar` and :func:`elements`. Most recipe
    statements assign variables that are never read, such as checksums, and are pruned before evaluation.
    """

    def evaluate(script: Column, top_level: Column) -> Column:
        statements = F.array_remove(matches(top_level, STATEMENT, 1), "")
        used_names = F.concat(
            matches(top_level, rf"\$\{{?({NAME})", 1), F.lit(list(variable_names))
        )
        function_names = F.transform(
            matches(script, ANY_FUNCTION_HEAD), lambda header: _first_word(header)
        )
        initial_state = _make_state(
            F.create_map(F.lit(UNSET), F.array()), F.array(), F.lit(True)
        )
        facts = F.struct(
            statements.alias("statements"),
            used_names.alias("read"),
            function_names.alias("functions"),
        )
        return F.aggregate(let(facts, _relevant_statements), initial_state, _step)[
            "variables"
        ]

    def evaluate_if_supported(script: Column) -> Column:
        return let(
            _strip_functions(script),
            lambda top: F.when(~top.rlike(UNSUPPORTED_SYNTAX), evaluate(script, top)),
        )

    normalized_text = F.regexp_replace(text, r"\r|\\\r?\n", "")
    return let(
        F.regexp_replace(normalized_text, HERE_DOCUMENT, "$1"), evaluate_if_supported
    )
