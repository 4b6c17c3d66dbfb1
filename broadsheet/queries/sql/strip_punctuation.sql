SELECT series, issue, para_pos,
       regexp_replace(
           regexp_replace(
               replace(p.paragraph, chr(10), ' '),
               '^[^\p{L}\p{N}_, ]+|[^\p{L}\p{N}_, ]+$', '', 'g'
           ),
           '[^\p{L}\p{N}_, ]+', ' ', 'g'
       ) AS paragraph
FROM {{split_paragraphs}} p
