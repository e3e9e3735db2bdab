"""Graph operators implemented as DataFrame transformations.

An *edge table* has ``src`` and ``dst`` columns of the same type. A *label table* has ``node`` and
``component``, the minimum id in the node's connected component. That id is the component's *root*.
"""
