"""Triple patterns and basic graph patterns as DataFrame plans.

A pattern is a 3-tuple of slots. A slot is

* ``"?name"`` - a variable; it binds a non-null term and becomes a column,
* ``"_:label"`` - a blank node in the query, a variable hidden from results,
* ``None`` - matches anything, NULL included (an absent lookup constant),
* any other string - a constant term that must equal the stored term exactly.

Constants become equality filters on the scan, so Parquet statistics and
dictionary filtering prune row groups; variables become columns, and shared
variables become equi-join keys. Catalyst and adaptive execution choose the
physical join per step from runtime sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import mul, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripleframe.session import ROWS_PER_TASK, job_dir, materialize
from tripleframe.sources.records import PredicateGraph

Pattern = tuple[str | None, str | None, str | None]
SLOTS = ("s", "p", "o")

# Solutions of one subject or product that are made at a time, and the most tasks that share them.
SOLUTIONS_PER_BLOCK = 1_000_000
MOST_TASKS = 10_000


def is_variable(slot: str | None) -> bool:
    return isinstance(slot, str) and (slot.startswith("?") or slot.startswith("_:"))


def var_name(slot: str) -> str:
    """Column name of a variable slot; blank nodes get a hidden name."""
    if slot.startswith("?"):
        name = slot[1:]
    else:
        name = "_bnode_" + slot[2:]
    if not name:
        raise ValueError(f"empty variable name in {slot!r}")
    return name


def pattern_variables(pattern: Pattern) -> list[str]:
    out: list[str] = []
    for slot in pattern:
        if is_variable(slot):
            name = var_name(slot)
            if name not in out:
                out.append(name)
    return out


def _check_names(names: Sequence[str]) -> None:
    lowered: dict[str, str] = {}
    for n in names:
        other = lowered.setdefault(n.lower(), n)
        if other != n:
            raise ValueError(f"variables ?{other} and ?{n} differ only in case")


def pattern_condition(pattern: Pattern, columns: Sequence[str] = SLOTS) -> Column:
    """The filter a pattern puts on a triple table (constants and repeated variables)."""
    conds: list[Column] = []
    seen: dict[str, str] = {}
    for slot, col in zip(pattern, columns):
        if slot is None:
            continue
        if is_variable(slot):
            name = var_name(slot)
            conds.append(F.col(col).isNotNull())
            if name in seen:
                conds.append(F.col(col) == F.col(seen[name]))
            else:
                seen[name] = col
        else:
            conds.append(F.col(col) == F.lit(slot))
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def pattern_source(triples, pattern: Pattern) -> DataFrame:
    """The triples a pattern reads: a table as is, or one predicate's branches of a
    :class:`~tripleframe.sources.records.PredicateGraph`."""
    if isinstance(triples, PredicateGraph):
        predicate = pattern[1]
        if predicate is not None and not is_variable(predicate):
            return triples.triples(predicate)
        return triples.triples()
    return triples


def match_pattern(triples: DataFrame | PredicateGraph, pattern: Pattern, keep_hidden: bool = False,
                  columns: Sequence[str] = SLOTS) -> DataFrame:
    """Bindings of one pattern: one row per matching triple, a column per variable.

    Repeated rows give repeated bindings (bag semantics). A literal in the
    subject or predicate slot simply matches nothing.
    """
    triples = pattern_source(triples, pattern)
    names = pattern_variables(pattern)
    _check_names(names)
    matched = triples.where(pattern_condition(pattern, columns))
    first_col: dict[str, str] = {}
    for slot, col in zip(pattern, columns):
        if is_variable(slot):
            first_col.setdefault(var_name(slot), col)
    keep = [n for n in names if keep_hidden or not n.startswith("_bnode_")]
    return matched.select(*[F.col(first_col[n]).alias(n) for n in keep])


def _shared(left: DataFrame, right: DataFrame) -> list[str]:
    return [c for c in left.columns if c in right.columns]


def join_bindings(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join of two solution tables whose shared variables are always bound."""
    shared = _shared(left, right)
    if not shared:
        return left.crossJoin(right)
    return left.join(right, on=shared, how="inner")


def _item_variables(item: Pattern | list) -> set[str]:
    if isinstance(item, list):
        return set().union(*map(_item_variables, item))
    return set(pattern_variables(item))


def match_graph(triples: DataFrame, patterns: Sequence[Pattern | list],
                keep_hidden: bool = False, allow_product: bool = False) -> DataFrame:
    """Solutions of a basic graph pattern (a list of triple patterns).

    Patterns are joined in the caller's order, except that a pattern sharing
    no variable with what is joined so far waits until one that does has been
    added. An item may itself be a list: its patterns are joined first, and the
    result then meets the rest on all variables they share, which keeps a
    frequent value of a single variable from multiplying rows. Patterns that
    share no variable raise an error unless ``allow_product`` is set. An empty
    list is the identity: one solution with no variables.
    """
    if not patterns:
        return triples.sparkSession.range(1).select()

    def solutions(item: Pattern | list) -> DataFrame:
        if isinstance(item, list):
            return match_graph(triples, item, keep_hidden=True, allow_product=allow_product)
        return match_pattern(triples, item, keep_hidden=True)

    remaining = list(patterns)
    result = solutions(remaining.pop(0))
    bound_vars = set(result.columns)
    while remaining:
        idx = next((i for i, item in enumerate(remaining) if bound_vars & _item_variables(item)), None)
        if idx is None:
            idx = 0
            if bound_vars and _item_variables(remaining[0]) and not allow_product:
                raise ValueError(f"{remaining[0]} shares no variable with the other patterns; "
                                 "set allow_product to combine all their matches")
        right = solutions(remaining.pop(idx))
        result = join_bindings(result, right)
        bound_vars |= set(right.columns)
    if not keep_hidden:
        result = result.select(*[c for c in result.columns if not c.startswith("_bnode_")])
    return result


def is_star(patterns: Sequence[Pattern | list]) -> bool:
    """Whether the patterns are several that all have the same variable as subject."""
    subjects = {None if isinstance(item, list) else item[0] for item in patterns}
    return len(patterns) > 1 and len(subjects) == 1 and is_variable(next(iter(subjects)))


def match_star(triples: DataFrame, patterns: Sequence[Pattern], work_dir: str) -> DataFrame:
    """Solutions of a star (see :func:`is_star`), the same rows as :func:`match_graph` gives.

    A subject's matches multiply, and a join on the subject makes all its solutions in
    one task: a few hundred rows with an empty subject have billions. The matches of such
    a subject are cut into blocks here, and each combination of blocks is joined by itself.
    """
    if not is_star(patterns):
        raise ValueError("the patterns of a star share a variable as subject")
    subject = var_name(patterns[0][0])
    matching = triples.where(reduce(or_, map(pattern_condition, patterns)))
    sizes = [f"_size{i}" for i in range(len(patterns))]
    counts = matching.groupBy("s").agg(*[F.count_if(pattern_condition(p)).alias(n) for p, n in zip(patterns, sizes)])
    product = reduce(mul, [F.col(n).cast("double") for n in sizes])
    large = materialize(counts.where(product > SOLUTIONS_PER_BLOCK), f"{work_dir}/subjects")
    if large.isEmpty():
        return match_graph(triples, patterns)

    rows = materialize(matching.join(large, "s", "left_semi"), f"{work_dir}/matches")
    few = rows.count() <= ROWS_PER_TASK
    per_block = max(1, int(SOLUTIONS_PER_BLOCK ** (1 / len(patterns))))
    blocks = large.withColumnRenamed("s", subject)
    for i, size in enumerate(sizes):
        last = F.floor((F.col(size) - 1) / per_block)
        blocks = blocks.withColumn(f"_block{i}", F.explode(F.sequence(F.lit(0).cast("long"), last))).drop(size)
    solutions = blocks.repartition(min(blocks.count(), MOST_TASKS))
    for i, pattern in enumerate(patterns):
        matches = match_pattern(rows, pattern, keep_hidden=True)
        position = F.row_number().over(Window.partitionBy(subject).orderBy(*matches.columns))
        matches = matches.withColumn(f"_block{i}", F.floor((position - 1) / per_block))
        solutions = join_bindings(solutions, F.broadcast(matches) if few else matches)
    others = match_graph(triples.join(large, "s", "left_anti"), patterns)
    return others.unionByName(solutions.select(*others.columns))


def cross_patterns(triples: DataFrame, first: Sequence[Pattern],
                   second: Sequence[Pattern]) -> DataFrame:
    """Product of two groups of patterns that share no variable."""
    a = match_graph(triples, first)
    b = match_graph(triples, second)
    if set(a.columns) & set(b.columns):
        raise ValueError("cross_patterns needs groups without shared variables")
    return a.crossJoin(b)


def stored_product(left: DataFrame, right: DataFrame) -> DataFrame:
    """Product of two stored tables, dealt to tasks by the number of rows it has.

    Spark makes a product from every pair of partitions and works both out again for each
    pair. Partitions therefore hold nothing but rows to combine, and those of the smaller
    table, which a task keeps, have at most ``ROWS_PER_TASK`` rows.
    """
    (n_few, few), (n_many, many) = sorted(((t.count(), t) for t in (left, right)), key=lambda pair: pair[0])
    parts = max(1, -(-n_few // ROWS_PER_TASK))
    tasks = min(-(-n_few * n_many // SOLUTIONS_PER_BLOCK), MOST_TASKS)
    many = many.repartition(max(left.sparkSession.sparkContext.defaultParallelism, tasks // parts))
    return many.crossJoin(few.repartition(parts).hint("shuffle_replicate_nl"))


def join_pattern(left: DataFrame, triples: DataFrame, pattern: Pattern,
                 nullable: Sequence[str] | None = None) -> DataFrame:
    """Extend solutions with a pattern's matches.

    A shared variable that is unbound (NULL) in a left row takes the right
    value. Rows are split by which of the nullable shared variables are bound;
    each part is an equi-join on the variables it has bound, and the parts are
    unioned. All parts read both sides, which are therefore worked out once and
    stored in a job folder. Variables not listed in ``nullable`` are treated as
    always bound, which keeps the common case a single join.
    """
    right = match_pattern(triples, pattern)
    return extend_bindings(left, right, nullable)


def extend_bindings(left: DataFrame, right: DataFrame,
                    nullable: Sequence[str] | None = None) -> DataFrame:
    shared = _shared(left, right)
    nullable = [c for c in (nullable if nullable is not None else shared) if c in shared]
    always = [c for c in shared if c not in nullable]
    out_cols = left.columns + [c for c in right.columns if c not in left.columns]
    if not nullable:
        return join_bindings(left, right).select(*out_cols)
    out = job_dir(left.sparkSession, "bindings")
    left, right = materialize(left, f"{out}/left"), materialize(right, f"{out}/right")
    parts = []
    n = len(nullable)
    for mask in range(1 << n):
        bound_here = [nullable[i] for i in range(n) if mask >> i & 1]
        unbound_here = [nullable[i] for i in range(n) if not mask >> i & 1]
        cond = reduce(lambda a, b: a & b,
                      [F.col(c).isNotNull() for c in bound_here]
                      + [F.col(c).isNull() for c in unbound_here], F.lit(True))
        part_left = left.where(cond).drop(*unbound_here)
        keys = always + bound_here
        if keys:
            joined = part_left.join(right, on=keys, how="inner")
        else:
            joined = stored_product(part_left, right)
        parts.append(joined.select(*out_cols))
    return reduce(lambda a, b: a.unionByName(b), parts)


def optional(left: DataFrame, right: DataFrame,
             condition=None) -> DataFrame:
    """OPTIONAL: extend each left solution where the right side matches, else keep it.

    ``condition`` is an optional filter that belongs to the optional part; it
    is a function of the two aliased sides (``F.col('l.x')``, ``F.col('r.y')``)
    and goes into the join condition, so it can never drop a left row.
    """
    shared = _shared(left, right)
    lcols = left.columns
    rcols = [c for c in right.columns if c not in lcols]
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"l.`{c}`") == F.col(f"r.`{c}`") for c in shared], F.lit(True))
    if condition is not None:
        cond = cond & condition
    joined = left.alias("l").join(right.alias("r"), cond, "left")
    return joined.select(*[F.col(f"l.`{c}`").alias(c) for c in lcols],
                         *[F.col(f"r.`{c}`").alias(c) for c in rcols])


def without_match(left: DataFrame, right: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
    """Negation: the left solutions that have no compatible right solution."""
    keys = list(on) if on is not None else _shared(left, right)
    return left.join(right.select(*keys).distinct(), on=keys, how="left_anti")


def theta_match(triples: DataFrame, patterns: Sequence[Pattern], condition: Column) -> DataFrame:
    """A basic graph pattern with a comparison across its patterns, as a residual filter."""
    return match_graph(triples, patterns).where(condition)
