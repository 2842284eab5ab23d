"""Item-to-item recommendations from co-occurrence counts, as PySpark jobs.

The notation used throughout the package:

    A[u,i]   number of log rows of user u with item i
    C[i,j]   sum over u of A[u,i] * A[u,j]: symmetric, diagonal included
    T[i]     sum over j of C[i,j]

    history score    s(i)   = (sum over j of C[i,j] * h[j]) / T[i]
    all-user score   s(u,i) =  sum over j of C[i,j] * r[u,j] / T[j]

The history score is a weighted mean of the ratings h in a caller-supplied history. The all-user score
distributes each rating r of a known user across the neighbours of the rated item.

A DataFrame is called materialized if it reads a stored table, optionally filtered or renamed, as the
result of `cowatch.runtime.materialize` does. Operators require this for inputs that they read twice.
"""

__version__ = "0.1.0"
