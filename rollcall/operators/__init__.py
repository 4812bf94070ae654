"""DataFrame-to-DataFrame transformations.

Not all operators are lazy. Matching computes the dictionary's size eagerly, and operators that
reuse an intermediate result first materialize it in the shared directory.
"""
