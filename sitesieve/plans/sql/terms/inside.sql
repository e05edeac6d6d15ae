SELECT id, shape FROM ($touching) WHERE NOT on_ring
