"""tripleframe: RDF graph analytics as Spark DataFrame plans.

* ``functions`` - Column expressions over stored terms (SPARQL term functions,
  escaping).
* ``sources`` - readers: triple tables, N-Triples/N-Quads lines, Turtle/TriG,
  JSON-LD, record tables, benchmark logs, SQL over registered tables.
* ``operators`` - patterns and joins, solution modifiers, cleaning, layouts,
  federation, fragments, run statistics, word counts.
* ``sinks`` - writers for triple tables and text formats.
* ``streaming`` - the micro-batch word count.
* ``plans`` - ready-made jobs ``job(spark, tables_dir) -> DataFrame``.
* ``session`` - session defaults and the shared job folder.
"""
