SELECT *
FROM (VALUES ('X-Small', 8), ('Small', 16), ('Medium', 32), ('Large', 64), ('X-Large', 128), ('2X-Large', 256))
    AS sizes (warehouse_size, threads)
