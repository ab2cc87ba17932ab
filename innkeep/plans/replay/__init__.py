"""Set-based replay of the desk log, with the same results as running its entries sequentially.

Entry ids act as logical timestamps. For each table, parents first, the replay derives every row's
validity interval and values. Each entry is then validated with an as-of join to its parents at its
own id. Cascading deletes need no separate step: a row is valid only `until` its parent is deleted.
"""
