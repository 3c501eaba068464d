"""The artist collaboration network, in which two artists are linked if they share a track.

A track's cast is the set of its artists. These algorithms traverse large casts via their track instead of
expanding them into pairs, so a compilation with thousands of credits produces thousands of rows, not millions.
Each iteration materialises its result as the input to the next.
"""
