"""Replay all five feeds in arrival order, so each request sees the effects of every earlier one.

Within one batch, a member can register and borrow, an item can be returned and lent again, an email can be released
and reused, and a loan can be opened, returned, fined and paid for. Ties on ``seq`` are broken in this order: items,
members, returns, checkouts, payments.

The feeds have a circular dependency: checkouts depend on membership and returned items, returns on loans, payments on
fines, and removals on who has borrowed or paid. It is resolved by fixed-point iteration: each step runs as a parallel
job over all requests, and passes repeat until the state stops changing. Since a request depends only on earlier ones,
the fixed point is unique and matches sequential processing. Convergence typically takes two passes. Persisted tables
are read before and after the loop, never inside it.
"""
