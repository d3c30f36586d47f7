WITH shops AS (
    SELECT
        shop_id, attempt,
        json_extract(try_cast(body AS JSON), '$.menus') AS found,
        if(json_type(found) = 'OBJECT', [found], json_extract(found, '$[*]')) AS menus
    FROM shop_responses
    WHERE status = 200
), menus AS (
    SELECT
        shop_id, attempt, menu_no,
        menu ->> '$.title' AS menu_title,
        json_extract(menu, '$.dishes') AS listed,
        if(json_type(listed) = 'OBJECT', [listed], json_extract(listed, '$[*]')) AS dishes
    FROM (SELECT *, unnest(menus) AS menu, generate_subscripts(menus, 1) AS menu_no FROM shops)
)
SELECT
    shop_id, attempt, menu_no::INTEGER AS menu_no, dish_no::INTEGER AS dish_no, menu_title,
    dish ->> '$.name' AS dish_name,
    try_cast(dish ->> '$.price' AS DOUBLE) AS price
FROM (SELECT *, unnest(dishes) AS dish, generate_subscripts(dishes, 1) AS dish_no FROM menus)
WHERE json_type(dish) = 'OBJECT'
