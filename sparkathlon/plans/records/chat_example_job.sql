WITH chats AS (
    SELECT sample_id, 'Output ONLY valid ' || upper(format_name) AS instruction, prompt_text,
           target_text || '<|end|>' AS reply,
           concat_ws(chr(10), '<|system|>', instruction, '<|user|>', prompt_text, '<|assistant|>', '') AS prompt,
           string_split(prompt || reply || chr(10), '')[1:1024] AS letters
    FROM format_samples
    WHERE target_text IS NOT NULL
)
SELECT sample_id,
       [{'role': 'system', 'content': instruction}, {'role': 'user', 'content': prompt_text},
        {'role': 'assistant', 'content': reply}] AS messages,
       [unicode(letter) FOR letter IN letters] AS input_ids, least(length(prompt), 1024)::INT AS prompt_tokens,
       [if(i <= length(prompt), -100, unicode(letter)) FOR letter, i IN letters] AS labels
FROM chats
