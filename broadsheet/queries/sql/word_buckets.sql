-- 32-bit MurmurHash3 with seed 42. Multiplying by 2^32 + 1 repeats a value, so a shift rotates it.
WITH blocks AS (
    SELECT word, length(word) // 4 AS n_whole,
           [list_sum([ascii(word[first + i])::HUGEINT << (8 * i) FOR i IN range(4)])
            FOR first IN range(1, length(word) + 1, 4)] AS blocks
    FROM (SELECT word FROM {{piece_words}} UNION SELECT word FROM {{scored_words}})
), scrambled AS (
    SELECT word, n_whole,
           [((k * 3432918353 % 4294967296 * 4294967297) >> 17) * 461845907 % 4294967296
            FOR k IN blocks] AS blocks
    FROM blocks
), folded AS (
    SELECT word,
           list_reduce(
               list_prepend(42::HUGEINT, blocks[1:n_whole]),
               lambda h, k: (((xor(h, k) * 4294967297) >> 19) * 5 + 3864292196) % 4294967296
           ) AS body,
           xor(xor(body, coalesce(blocks[n_whole + 1], 0)), length(word)) AS h1,
           xor(h1, h1 >> 16) * 2246822507 % 4294967296 AS h2,
           xor(h2, h2 >> 13) * 3266489909 % 4294967296 AS h3
    FROM scrambled
)
SELECT word, (xor(h3, h3 >> 16) % 262144)::INT AS bucket FROM folded
