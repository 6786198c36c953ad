-- The tokens of each rule line, without its comment.
SELECT rule_file, line_no,
       regexp_extract_all(
           regexp_replace(rule_text, if(rule_file LIKE 'block/%', '(?s)(^|\s)#.*', '(?s)#.*'), ''),
           '[^ \t\r]+') AS tokens
FROM network_rules
