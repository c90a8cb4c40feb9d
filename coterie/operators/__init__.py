"""DataFrame transformations for graphs.

Two schemas are used throughout:

* ``edges(src, dst)``: one row per undirected edge. Duplicate rows are parallel edges, and a
  self-loop adds 2 to its vertex's degree. The vertex set is the set of edge endpoints.
* ``assignment(id, community)``: one row per vertex.

Where an operator accepts ``by``, those columns are grouping keys that identify independent graphs.
They must be present and non-null in every input, and they come first in the output.
"""
