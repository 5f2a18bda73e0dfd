"""tallyweave: per-key integer tallies over a message stream, built on Spark.

The system keeps one number per string key, the sum of the integer values
sent for it, in two layers:

* a batch layer that recomputes the totals from the whole archived history
  at every cycle and publishes them as a versioned batch view, and
* a speed layer that streams new records into per-micro-batch increments,
  from which two rotating real-time views are summed.

A serving merge adds the increments after the batch view's cut to the batch
view, so every record counts exactly once.
"""
